"""Queries on external wholesale data, where ``data_dir`` contains the normalised TPC-H tables."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.numbers import cast_decimals_to_double
from tillsight.operators import rfm
from tillsight.operators.orders import order_rollup, snapshot_date_col
from tillsight.sources.scratch import stage
from tillsight.sources.wholesale import WholesaleTables


def conform_external_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform external line items to the order-line schema."""
    return cast_decimals_to_double(WholesaleTables(spark, data_dir).lines)


def conform_external_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform external customers to the account schema, with first purchase as the signup date."""
    return WholesaleTables(spark, data_dir).accounts


def external_rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and monetary value of each RFM segment in the external data."""
    required_cols = ["order_id", "customer_id", "order_date", "region", "revenue"]
    # Stage the lines so the joins run once and the rollup of a huge order isn't skewed to one task.
    lines = stage(WholesaleTables(spark, data_dir).lines.select(required_cols))
    scored = rfm.rfm_scores(order_rollup(lines), snapshot_date_col(lines))
    return rfm.segment_summary(scored).drop("position")
