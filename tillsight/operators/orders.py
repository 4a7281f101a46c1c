"""Aggregate order lines to order level, and orders to customer level.

If an order's lines conflict on customer, date or region, the minimum non-null value of each is
used, so the result is independent of row order. Fixed-size aggregates are partially computed
before the shuffle, so a very large order or customer does not cause task skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.nulls import all_not_null
from tillsight.functions.numbers import mean, total
from tillsight.operators.spread import Transform, aggregate_by_key


def snapshot_date_df(lines: DataFrame) -> DataFrame:
    """Return a one-row as-of date for recency, tenure and churn: the day after the latest order."""
    return lines.agg(F.date_add(F.max("order_date"), 1).alias("snapshot_date"))


def snapshot_date_col(lines: DataFrame) -> Column:
    """Return the snapshot date as a scalar subquery usable in any DataFrame."""
    return snapshot_date_df(lines).scalar()


def order_rollup(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per order with customer_id, order_date, region and order_value."""
    return (
        lines.filter(all_not_null("order_id"))
        .groupBy("order_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("order_date").alias("order_date"),
            F.min("region").alias("region"),
            total("revenue").alias("order_value"),
            *extra_aggs,
        )
    )


def order_baskets(lines: DataFrame) -> DataFrame:
    """Return the order rollup with each order's distinct category count and mean discount.

    ``lines`` is scanned more than once, so it should be a stored or staged table.
    """
    avg_discount = mean("discount_pct").alias("avg_discount")

    def make_rollup(category_count: Column) -> Transform:
        return lambda df: order_rollup(
            df, category_count.alias("n_categories"), avg_discount
        )

    # count_distinct doubles the steps of the whole aggregation, so use it only for hot keys.
    array_count = F.size(F.array_distinct(F.collect_list("category"))).cast("long")
    distinct_count = F.count_distinct("category")
    return aggregate_by_key(
        lines,
        "order_id",
        make_rollup(array_count),
        if_heavy=make_rollup(distinct_count),
    )


def rfm_base(orders: DataFrame) -> DataFrame:
    """Aggregate orders per customer into last_order, frequency (count) and monetary (total)."""
    return (
        orders.filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            F.count("*").alias("frequency"),
            F.sum("order_value").alias("monetary"),
        )
    )


def recency_days(customers: DataFrame, as_of: Column) -> DataFrame:
    """Add ``recency``: days from the last order to ``as_of``."""
    return customers.withColumn("recency", F.datediff(as_of, "last_order"))


def tenure_days(customers: DataFrame, as_of: Column) -> DataFrame:
    """Add ``tenure_days``: days from signup to ``as_of``."""
    return customers.withColumn("tenure_days", F.datediff(as_of, "signup_date"))
