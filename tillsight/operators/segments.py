"""Downstream analyses of RFM customer segments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.money import margin
from tillsight.functions.nulls import all_not_null
from tillsight.functions.numbers import safe_divide, total
from tillsight.operators.orders import order_rollup, snapshot_date_col
from tillsight.operators.rfm import rfm_scores
from tillsight.session import run_concurrently
from tillsight.sources.scratch import stage

# Maps RFM segments to marketing audiences.
AUDIENCES = {"At Risk": "win_back", "Lost": "no_retargeting"}
UNSCORED = "Unscored"


def _share_within(partition_col: str) -> Column:
    return safe_divide(
        "customers", F.sum("customers").over(Window.partitionBy(partition_col))
    )


def segments_by_known_type(rfm: DataFrame) -> DataFrame:
    """Cross-tabulate RFM segments against the recorded buyer type to check their agreement."""
    return (
        rfm.groupBy("segment", "segment_true")
        .agg(F.count("*").alias("customers"))
        .withColumn("share_of_type", _share_within("segment_true"))
    )


def segment_migration(lines: DataFrame, days: int = 90) -> DataFrame:
    """Count customers for each segment-to-segment transition over the last ``days`` days."""

    def compute_segments(period_lines: DataFrame, output_col: str) -> DataFrame:
        scored = rfm_scores(order_rollup(period_lines), snapshot_date_col(period_lines))
        return scored.select("customer_id", F.col("segment").alias(output_col))

    earlier_lines = lines.filter(
        F.col("order_date") < F.date_sub(snapshot_date_col(lines), days)
    )
    previous_segments, current_segments = run_concurrently(
        lines.sparkSession,
        lambda: compute_segments(earlier_lines, "from_segment"),
        lambda: compute_segments(lines, "to_segment"),
    )
    return (
        previous_segments.join(current_segments, "customer_id", "full")
        .fillna(UNSCORED, ["from_segment", "to_segment"])
        .groupBy("from_segment", "to_segment")
        .agg(F.count("*").alias("customers"))
        .withColumn("share", _share_within("from_segment"))
    )


def segment_category_mix(lines: DataFrame) -> DataFrame:
    """Aggregate buyers, revenue and margin by segment and category.

    Each line is attributed to its order's customer.
    """
    # Stage the orders because they are used twice, and so Spark can split skewed orders' lines
    # across tasks in the join.
    orders = stage(order_rollup(lines).drop("region"))
    segments = rfm_scores(orders, snapshot_date_col(lines)).select(
        "customer_id", "segment"
    )
    return (
        lines.filter(all_not_null("category"))
        .drop("customer_id")
        .join(orders.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id", "category")
        .agg(total("revenue").alias("revenue"), total(margin()).alias("margin"))
        .join(segments, "customer_id")
        .groupBy("segment", "category")
        .agg(
            F.count("*").alias("buyers"),
            F.sum("revenue").alias("revenue"),
            F.sum("margin").alias("margin"),
        )
    )


def campaign_audiences(rfm: DataFrame) -> DataFrame:
    """Return customers whose segment is in ``AUDIENCES``, with their marketing audience."""
    audience = F.coalesce(
        *(
            F.when(F.col("segment") == segment, name)
            for segment, name in AUDIENCES.items()
        )
    )
    return rfm.filter(F.col("segment").isin(*AUDIENCES)).select(
        "customer_id", audience.alias("audience"), "recency", "monetary", "region"
    )
