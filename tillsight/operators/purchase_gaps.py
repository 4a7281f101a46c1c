"""Gaps in days between each customer's consecutive purchases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.nulls import all_not_null
from tillsight.functions.numbers import safe_divide
from tillsight.operators.churn import INACTIVE_DAYS


def purchase_days(purchases: DataFrame) -> DataFrame:
    """Return distinct non-null (customer_id, order_date) pairs: one row per customer per day."""
    key_cols = ["customer_id", "order_date"]
    return purchases.filter(all_not_null(*key_cols)).select(key_cols).distinct()


def with_next_purchase(purchase_dates: DataFrame) -> DataFrame:
    """Add ``next_purchase`` and ``gap_days``; both are null on a customer's last purchase date."""
    next_date = F.lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    return purchase_dates.withColumn("next_purchase", next_date).withColumn(
        "gap_days", F.datediff("next_purchase", "order_date")
    )


def gap_distribution(orders: DataFrame) -> DataFrame:
    """Return the gap count, distinct customer count and cumulative share per gap length."""
    cumulative_gaps = F.sum("gaps").over(Window.orderBy("gap_days"))
    total_gaps = F.sum("gaps").over(Window.partitionBy())
    return (
        with_next_purchase(purchase_days(orders))
        .filter(all_not_null("gap_days"))
        .groupBy("gap_days")
        .agg(
            F.count("*").alias("gaps"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .withColumn("cumulative_share", safe_divide(cumulative_gaps, total_gaps))
    )


def revenue_by_buyer_status(
    orders: DataFrame, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Aggregate buyers, orders and revenue by month and buyer status.

    A customer is ``new`` in the month of their first order. In a later month they are ``won_back``
    if its first order follows a gap of more than ``inactive_days``, and otherwise ``returning``.
    """
    prev_order_date = F.lag("last").over(
        Window.partitionBy("customer_id").orderBy("month_end")
    )
    status = (
        F.when(prev_order_date.isNull(), "new")
        .when(F.datediff("first", prev_order_date) > inactive_days, "won_back")
        .otherwise("returning")
    )
    return (
        orders.filter(all_not_null("customer_id", "order_date"))
        .groupBy("customer_id", F.last_day("order_date").alias("month_end"))
        .agg(
            F.min("order_date").alias("first"),
            F.max("order_date").alias("last"),
            F.count("*").alias("orders"),
            F.sum("order_value").alias("revenue"),
        )
        .withColumn("status", status)
        .groupBy("month_end", "status")
        .agg(
            F.count("*").alias("buyers"),
            F.sum("orders").alias("orders"),
            F.sum("revenue").alias("revenue"),
        )
    )
