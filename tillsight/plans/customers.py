"""Queries for customer value: RFM scores, segments and campaign audiences."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.nulls import all_not_null
from tillsight.functions.numbers import cast_decimals_to_double
from tillsight.jobs import names
from tillsight.jobs.lists import publish_audiences
from tillsight.models import clusters
from tillsight.models.customer_spend import spend_forecast
from tillsight.operators import customer_value, rfm, segments
from tillsight.operators.orders import order_rollup, rfm_base, snapshot_date_col
from tillsight.operators.segment_history import segment_history
from tillsight.sources.csv_files import write_csv
from tillsight.sources.files import join_path
from tillsight.sources.scratch import make_scratch_path
from tillsight.sources.tables import ShopTables, write_table


def _rfm_measures(lines: DataFrame) -> DataFrame:
    return rfm.rfm_measures(order_rollup(lines), snapshot_date_col(lines))


def _rfm_scores(lines: DataFrame) -> DataFrame:
    return rfm.rfm_scores(order_rollup(lines), snapshot_date_col(lines))


def _scored_accounts(shop: ShopTables) -> DataFrame:
    return rfm.rfm_with_customer(_rfm_scores(shop.lines), shop.accounts)


def rfm_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each buyer's RFM scores and segment, and publish them as CSV."""
    scored = _scored_accounts(ShopTables(spark, data_dir))
    write_csv(
        scored, join_path(output_dir or make_scratch_path(spark, "rfm"), names.RFM_CSV)
    )
    return cast_decimals_to_double(scored)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores and segments from approximate quintiles, for very large customer bases."""
    lines = ShopTables(spark, data_dir).lines
    scored = rfm.rfm_scores(
        order_rollup(lines), snapshot_date_col(lines), rfm.estimated_cuts
    )
    return cast_decimals_to_double(
        scored.select(
            "customer_id", *rfm.MEASURES, "r_score", "f_score", "m_score", "segment"
        )
    )


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's customer count and average value relative to the top segment."""
    summary = rfm.segment_summary(_rfm_scores(ShopTables(spark, data_dir).lines))
    return rfm.segment_value_index(summary)


def rfm_quintile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact quintile boundaries of the three RFM measures, to help explain scores."""
    return rfm.quintile_edges(_rfm_measures(ShopTables(spark, data_dir).lines))


def frequency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank scored buyers by order count, showing why tied frequencies can get different scores."""
    buyers = rfm_base(order_rollup(ShopTables(spark, data_dir).lines)).filter(
        all_not_null("last_order")
    )
    return rfm.frequency_rank(buyers.select("customer_id", "frequency"))


def rfm_against_known_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate segments against recorded buyer types to validate the segmentation."""
    return segments.segments_by_known_type(
        _scored_accounts(ShopTables(spark, data_dir))
    )


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between segments over the last 90 days."""
    return segments.segment_migration(ShopTables(spark, data_dir).lines)


def rfm_segment_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each customer's segment history with validity intervals and publish it as a table."""
    history = segment_history(order_rollup(ShopTables(spark, data_dir).lines))
    path = join_path(
        output_dir or make_scratch_path(spark, "history"), names.SEGMENT_HISTORY
    )
    write_table(history, path)
    return cast_decimals_to_double(spark.read.parquet(path))


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each customer's spend over the next 90 days, with a backtest on the last 90."""
    lines = ShopTables(spark, data_dir).lines
    return cast_decimals_to_double(
        spend_forecast(order_rollup(lines), snapshot_date_col(lines))
    )


def segment_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer count, revenue and margin by segment and category."""
    return cast_decimals_to_double(
        segments.segment_category_mix(ShopTables(spark, data_dir).lines)
    )


def campaign_audiences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the win-back and ad suppression audiences and publish them as two lists."""
    scored = _scored_accounts(ShopTables(spark, data_dir))
    audiences = publish_audiences(
        scored, output_dir or make_scratch_path(spark, "campaigns")
    )
    return cast_decimals_to_double(audiences)


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into six k-means clusters on RFM measures, to compare with the segments."""
    return cast_decimals_to_double(
        clusters.rfm_clusters(_rfm_measures(ShopTables(spark, data_dir).lines))
    )


def top_customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by spend per home region, with their share of its revenue."""
    shop = ShopTables(spark, data_dir)
    top_customers = customer_value.top_customers_by_region(
        order_rollup(shop.lines), shop.accounts
    )
    return cast_decimals_to_double(top_customers)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and cumulative share by customer spend percentile, from the top 1% down."""
    orders = order_rollup(ShopTables(spark, data_dir).lines)
    return cast_decimals_to_double(customer_value.revenue_concentration(orders))
