"""Queries for signup cohort analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.numbers import cast_decimals_to_double
from tillsight.jobs.lists import publish_cohort_table
from tillsight.operators import cohorts, dashboard, estimates
from tillsight.operators.orders import order_rollup, snapshot_date_col
from tillsight.sources.scratch import make_scratch_path
from tillsight.sources.tables import ShopTables


def _buyer_counts(shop: ShopTables) -> DataFrame:
    return cohorts.cohort_counts(order_rollup(shop.lines), shop.accounts)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly buyer retention for each signup cohort, relative to its first month."""
    return cohorts.cohort_retention(_buyer_counts(ShopTables(spark, data_dir)))


def cohort_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention, cell text and intensity for the first 12 cohorts and 7 cohort ages."""
    return dashboard.retention_cells(
        cohorts.cohort_matrix(cohort_retention(spark, data_dir))
    )


def cohort_pivot_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the full cohort table in wide format and return it unpivoted, one row per cell."""
    counts = _buyer_counts(ShopTables(spark, data_dir))
    published = publish_cohort_table(
        counts, output_dir or make_scratch_path(spark, "cohorts")
    )
    return cohorts.cohort_unpivot(published)


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active share of signups and cumulative revenue per signup by cohort and age."""
    shop = ShopTables(spark, data_dir)
    return cast_decimals_to_double(
        cohorts.cohort_lifetime_value(
            order_rollup(shop.lines), shop.accounts, snapshot_date_col(shop.lines)
        )
    )


def approx_cohort_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by cohort and age."""
    shop = ShopTables(spark, data_dir)
    return estimates.cohort_buyers(shop.lines, shop.accounts)
