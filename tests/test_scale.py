"""Tests for query plans and execution under data skew, where a hot key holds a third of the rows."""

import json
import re
import subprocess
import sys
from collections import defaultdict
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import skewed_run
from tillsight.plans import cohorts, quality, sales, scorers

KEYED_TABLES = (
    "customer_accounts",
    "product_categories",
    "customer",
    "part",
    "nation",
    "region",
)

# Skew the data toward one customer, order, date, file, score and group of duplicates.
SKEWED_TABLES = {
    "order_lines": """
        SELECT * EXCLUDE (lot) REPLACE (
            if(lot = 0, 'BULK', order_id) AS order_id,
            if(lot = 1, 'CUST00077', customer_id) AS customer_id,
            if(lot = 1, DATE '2024-10-10', order_date) AS order_date)
        FROM (SELECT *, hash(order_id) % 3 AS lot FROM order_lines)""",
    "risk_scores": """
        SELECT * REPLACE (if(hash(customer_id) % 2 = 0, 0.5, score) AS score) FROM risk_scores
        UNION ALL SELECT 'CUST00077', 'copies', DATE '2024-10-01', 0.5 FROM range(5000)""",
    "order_file_lines": """
        FROM order_file_lines
        UNION ALL SELECT 'huge.csv', row_number() OVER (ORDER BY line_no, file_name), line_text
        FROM order_file_lines""",
    "customer_file_lines": """
        SELECT * REPLACE (regexp_replace(line_text, 'CUST[0-9]*[0-3],', 'CUST00077,') AS line_text)
        FROM customer_file_lines""",
    "checkout_lines": """
        SELECT * REPLACE (if(order_no % 3 = 0, 77, customer_no) AS customer_no,
                          if(order_no % 3 = 0, TIMESTAMP '2024-10-10', ordered_at) AS ordered_at)
        FROM checkout_lines""",
    "lineitem": """
        SELECT * REPLACE (if(l_orderkey % 3 = 0, 1, l_orderkey) AS l_orderkey) FROM lineitem""",
    "orders": "SELECT * REPLACE (if(o_orderkey % 3 = 2, 1, o_custkey) AS o_custkey) FROM orders",
    **{name: f"FROM {name}" for name in KEYED_TABLES},
}

# Each omitted query has the same shuffle pattern as one of these.
QUERIES = (
    "prepare_order_export",
    "sales_analysis_job",
    "ingest_order_files",
    "order_file_audit",
    "customer_accounts_upsert",
    "incremental_order_upsert",
    "order_line_validation",
    "revenue_reconciliation",
    "conform_external_customers",
    "external_rfm_summary",
    "revenue_mix_drilldown",
    "rfm_segment_migration",
    "segment_category_mix",
    "revenue_concentration",
    "approx_cohort_buyers",
    "repeat_purchase_gaps",
    "monthly_churn_history",
    "churn_training_table",
    "churn_forward_table",
    "churn_stratified_split",
    "score_roc_curve",
    "score_decile_lift",
    "stream_sales_kpis",
    "stream_customer_totals",
    "stream_cohort_buyers",
    "stream_lapse_alerts",
    "stream_churn_scoring",
)

FILES_PER_TABLE = 16
# Smaller stages process aggregates (months, cells or ranges), not customers or order lines.
LARGE_STAGE_ROWS = 2_000


@dataclass
class QueryTrace:
    """A query's physical plans, input row count and per-task shuffle read counts."""

    plans: list[str] = field(default_factory=list)
    rows_scanned: int = 0
    rows_read: dict[int, list[int]] = field(default_factory=lambda: defaultdict(list))


def read_traces(event_log: Path) -> dict[str, QueryTrace]:
    traces = defaultdict(QueryTrace)
    plan_by_execution = {}
    trace_by_stage = {}
    with event_log.open() as lines:
        for event in map(json.loads, lines):
            if event["Event"].endswith("SQLExecutionStart"):
                plan_by_execution[str(event["executionId"])] = event[
                    "physicalPlanDescription"
                ]
            elif event["Event"] == "SparkListenerJobStart":
                trace = traces[event["Properties"][skewed_run.QUERY_PROPERTY]]
                execution_id = event["Properties"].get("spark.sql.execution.id")
                trace.plans.append(plan_by_execution.get(execution_id, ""))
                trace_by_stage |= dict.fromkeys(event["Stage IDs"], trace)
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                shuffle_rows = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                trace_by_stage[event["Stage ID"]].rows_read[event["Stage ID"]].append(
                    shuffle_rows
                )
                input_rows = event["Task Metrics"]["Input Metrics"]["Records Read"]
                trace_by_stage[event["Stage ID"]].rows_scanned += input_rows
    return traces


def test_order_baskets_uses_single_scan(spark, small_dir, capsys):
    sales.order_baskets(spark, small_dir).explain("formatted")
    assert capsys.readouterr().out.count("ReadSchema") == 1


def test_approx_cohort_buyers_aggregates_before_join(spark, small_dir, capsys):
    cohorts.approx_cohort_buyers(spark, small_dir).explain()
    assert "partial_count" in capsys.readouterr().out.partition("Join")[2]


def test_score_calibration_pushes_down_evaluation_date_range(spark, small_dir, capsys):
    scorers.score_calibration(spark, small_dir).explain("formatted")
    pushdown_pattern = (
        r"PushedFilters: .*GreaterThanOrEqual\(order_date.*LessThanOrEqual\(order_date"
    )
    assert len(re.findall(pushdown_pattern, capsys.readouterr().out)) == 2


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (sales.monthly_trend, {"order_date,revenue", "order_id,order_date"}),
        (sales.seasonal_line_tags, {"order_id,order_date,revenue"}),
        (sales.approx_order_value_quantiles, {"order_id,order_date,region,revenue"}),
    ],
)
def test_scans_prune_unused_columns(spark, small_dir, capsys, query, scans):
    query(spark, small_dir).explain("formatted")
    schemas = re.findall(r"ReadSchema: (.*)", capsys.readouterr().out)
    assert {",".join(re.findall(r"(\w+):", schema)) for schema in schemas} == scans


def test_filters_are_pushed_down_to_scan(spark, small_dir, capsys):
    quality.line_revenue_audit(spark, small_dir).explain("formatted")
    assert re.search(r"PushedFilters: .*IsNotNull\(quantity\)", capsys.readouterr().out)
