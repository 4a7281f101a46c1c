"""End-to-end tests for the publishing jobs and the CLI."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tillsight.cli import main
from tillsight.jobs import churn, names, refresh
from tillsight.jobs.analysis import run_sales_analysis
from tillsight.jobs.ingest import ACCOUNTS, CUSTOMER_FEED, ORDER_FEED
from tillsight.jobs.prepare import export_inputs, run_preparation
from tillsight.plans import customers, loading_sql, shared_sql
from tillsight.plans.catalog import QUERIES
from tillsight.schemas import SchemaError

REFRESH_SUMMARY_SQL = f"""
    WITH order_lines AS ({loading_sql.ACCEPTED_ORDER_LINES}),
    customer_accounts AS (
        SELECT DISTINCT ON (customer_id) * FROM ({loading_sql.ACCEPTED_CUSTOMER_LINES})
        ORDER BY file_name DESC, line_no DESC),
    {shared_sql.PROFILES_CTE}
    SELECT coalesce(sum(revenue::DECIMAL(18, 2)), 0)::DOUBLE AS total_revenue,
           count(DISTINCT order_id) AS total_orders,
           (SELECT count(*) FROM customer_accounts) AS total_customers,
           {shared_sql.round_half_even_sql("total_revenue / nullif(total_orders, 0)", 2)} AS avg_order_value,
           (SELECT count(DISTINCT customer_id) FROM baskets WHERE order_date IS NOT NULL) AS buyers,
           (SELECT count(*) FROM eligible) AS n_eligible,
           (SELECT {shared_sql.round_half_even_sql("avg(churned)", 4)} FROM eligible) AS churn_rate
    FROM order_lines"""


def load_json(directory: Path, name: str) -> dict:
    return json.loads((directory / name).read_text())


def test_refresh_reprocesses_raw_files_after_completed_run(spark, tmp_path, capsys):
    orders_path = tmp_path / "orders.csv"
    accounts_path = tmp_path / "accounts.csv"
    accounts_path.write_text(
        f"{','.join(CUSTOMER_FEED.schema.names)}\nC1,,,2020-01-01\n"
    )
    header = ",".join(ORDER_FEED.schema.names)
    for revenue in (5, 8):
        orders_path.write_text(f"{header}\nO1,C1,2024-01-01,,,,,,{revenue},\n")
        main(
            [
                "refresh",
                f"--orders={orders_path}",
                f"--customers={accounts_path}",
                f"--output={tmp_path}",
            ]
        )
        assert json.loads(capsys.readouterr().out)["total_revenue"] == revenue


def test_cli_lists_queries_and_saves_results(spark, small_dir, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    main(
        ["query", "sales_kpis", "--input", small_dir, "--save", str(tmp_path / "kpis")]
    )
    assert len(pq.read_table(tmp_path / "kpis")) == 1
    with pytest.raises(SystemExit, match="publishes nothing"):
        main(["query", "sales_kpis", "--input", small_dir, "--output", str(tmp_path)])
