"""Sales KPIs, monthly trends and revenue breakdowns by region and category.

Revenue is grouped by line-level date, region and category; order counts use order-level values.
Rows with a null grouping key are excluded from that breakdown but included in the totals.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.money import margin
from tillsight.functions.months import month_label, month_starts
from tillsight.functions.nulls import all_not_null
from tillsight.functions.numbers import safe_divide, round_half_even, total
from tillsight.operators.ranking import rank_by_measure


def row_count(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery."""
    return df.agg(F.count("*")).scalar()


def with_avg_order_value(totals: DataFrame) -> DataFrame:
    """Add ``avg_order_value``: total_revenue / total_orders, rounded to 2 decimal places."""
    avg_order_value = safe_divide("total_revenue", "total_orders")
    return totals.withColumn("avg_order_value", round_half_even(avg_order_value, 2))


def kpis(lines: DataFrame, orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row with revenue, orders, accounts (including non-buyers) and mean order value."""
    return (
        lines.agg(total("revenue").alias("total_revenue"))
        .withColumns(
            {"total_orders": row_count(orders), "total_customers": row_count(accounts)}
        )
        .transform(with_avg_order_value)
    )


def dataset_profile(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row with row and order counts, date range, snapshot date and total revenue."""
    return lines.agg(
        F.count("*").alias("line_rows"),
        F.count_distinct("order_id").alias("orders"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.date_add(F.max("order_date"), 1).alias("snapshot_date"),
        total("revenue").alias("total_revenue"),
    ).select(row_count(accounts).alias("customer_rows"), "*")


def _aggregate_by_month(df: DataFrame, agg_expr: Column, output_col: str) -> DataFrame:
    """Aggregate by month and fill gaps between months with 0."""
    next_month_with_data = F.lead("month").over(Window.orderBy("month"))
    return (
        df.filter(all_not_null("order_date"))
        .groupBy(F.last_day("order_date").alias("month"))
        .agg(agg_expr.alias(output_col))
        .withColumn(
            "until", F.coalesce(F.add_months(next_month_with_data, -1), "month")
        )
        .select(
            output_col,
            F.posexplode(month_starts("month", "until")).alias("step", "first_day"),
        )
        .select(
            F.last_day("first_day").alias("month_end"),
            month_label("first_day").alias("label"),
            F.when(F.col("step") == 0, F.col(output_col))
            .otherwise(0)
            .alias(output_col),
        )
    )


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Sum revenue for each calendar month in the data's range, with 0 for empty months."""
    return _aggregate_by_month(lines, total("revenue"), "revenue")


def monthly_orders(orders: DataFrame) -> DataFrame:
    """Count orders for each calendar month in the data's range, with 0 for empty months."""
    return _aggregate_by_month(orders, F.count("*"), "orders")


def monthly_trend(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Join monthly revenue with monthly order counts."""
    order_counts = monthly_orders(orders).drop("label")
    return (
        monthly_revenue(lines)
        .join(order_counts, "month_end", "left")
        .fillna({"orders": 0})
    )


def revenue_by(lines: DataFrame, group_col: str) -> DataFrame:
    """Sum revenue and margin for each non-null value of ``group_col``."""
    return (
        lines.filter(all_not_null(group_col))
        .groupBy(group_col)
        .agg(total("revenue").alias("revenue"), total(margin()).alias("margin"))
    )


def region_orders(orders: DataFrame) -> DataFrame:
    """Count orders per non-null region."""
    return (
        orders.filter(all_not_null("region"))
        .groupBy("region")
        .agg(F.count("*").alias("orders"))
    )


def category_performance(lines: DataFrame) -> DataFrame:
    """Return revenue and margin per category, with a rank for each measure."""
    return rank_by_measure(
        revenue_by(lines, "category"), "category", "revenue", "margin"
    )


def region_performance(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return revenue and order count per region, with a rank for each measure."""
    return (
        revenue_by(lines, "region")
        .drop("margin")
        .join(region_orders(orders), "region", "left")
        .fillna({"orders": 0})
        .transform(rank_by_measure, "region", "revenue", "orders")
    )


def preaggregate_lines(lines: DataFrame) -> DataFrame:
    """Pre-aggregate order lines by month, region, category and margin rate.

    The much smaller result yields the same revenue, margin, monthly figures and snapshot date as
    the input, so a job that needs several of those scans the lines only once.
    """
    return (
        lines.groupBy(
            F.last_day("order_date").alias("month"), "region", "category", "margin_pct"
        )
        .agg(F.max("order_date").alias("order_date"), F.sum("revenue").alias("revenue"))
        .drop("month")
    )
