"""Quarantine order lines and accounts that fail the data quality checks the analyses rely on."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.jobs import names
from tillsight.operators.quality import (
    NO_ORDERS,
    find_accounts_without_orders,
    find_invalid_lines,
    line_checks,
)
from tillsight.operators.sales import row_count
from tillsight.session import run_concurrently
from tillsight.sources.files import join_path
from tillsight.sources.tables import write_table


def _quarantine_failures(
    source_df: DataFrame, invalid_df: DataFrame, checks: Iterable[str], path: str
) -> DataFrame:
    """Write the invalid rows to ``path``, and count failures per check from the written data."""
    write_table(invalid_df, path)
    quarantined = invalid_df.sparkSession.read.schema(invalid_df.schema).parquet(path)
    failure_counts = (
        F.count_if(F.array_contains("failed_checks", name)).alias(name)
        for name in checks
    )
    return (
        quarantined.agg(*failure_counts)
        .unpivot([], None, "check_name", "rows_failed")
        .select("check_name", row_count(source_df).alias("rows_checked"), "rows_failed")
    )


def validate_order_lines(
    lines: DataFrame, accounts: DataFrame, categories: DataFrame, output_dir: str
) -> DataFrame:
    """Publish all invalid rows with their failed checks, and return one summary row per check."""

    def check_lines() -> DataFrame:
        invalid_df = find_invalid_lines(lines, accounts, categories)
        return _quarantine_failures(
            lines, invalid_df, line_checks(), join_path(output_dir, names.FAILING_LINES)
        )

    def check_accounts() -> DataFrame:
        invalid_df = find_accounts_without_orders(lines, accounts)
        return _quarantine_failures(
            accounts,
            invalid_df,
            [NO_ORDERS],
            join_path(output_dir, names.FAILING_ACCOUNTS),
        )

    line_summary, account_summary = run_concurrently(
        lines.sparkSession, check_lines, check_accounts
    )
    return line_summary.union(account_summary)
