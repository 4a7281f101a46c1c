"""Data quality queries for the analysis inputs."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.numbers import cast_decimals_to_double
from tillsight.jobs.validation import validate_order_lines
from tillsight.operators import pricing, quality
from tillsight.sources.scratch import make_scratch_path
from tillsight.sources.tables import ShopTables


def order_line_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count failures for each of ten checks and publish the failing rows with their reasons."""
    tables = ShopTables(spark, data_dir)
    output_dir = output_dir or make_scratch_path(spark, "validation")
    return validate_order_lines(
        tables.lines, tables.accounts, tables.categories, output_dir
    )


def line_revenue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose booked revenue is inconsistent with price, quantity and discount."""
    return cast_decimals_to_double(
        quality.line_revenue_audit(ShopTables(spark, data_dir).lines)
    )


def price_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checkout lines quoted outside their category's range, with the corrected price."""
    tables = ShopTables(spark, data_dir)
    return cast_decimals_to_double(
        pricing.price_corrections(tables.checkouts, tables.categories)
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each report breakdown against total revenue, showing what it omits."""
    tables = ShopTables(spark, data_dir)
    return cast_decimals_to_double(
        quality.revenue_reconciliation(tables.lines, tables.accounts)
    )
