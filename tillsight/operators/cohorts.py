"""Signup cohort analysis: retention and revenue by month of signup.

A cell is keyed by ``cohort_month`` (the signup month) and ``cohort_index`` (calendar months since
signup). The index is negative for an order dated before the customer's signup month. The number
of cells is bounded by the date range, regardless of the number of customers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.months import cohort_label, month_start, month_diff
from tillsight.functions.nulls import all_not_null
from tillsight.functions.numbers import safe_divide, round_half_even, total
from tillsight.schemas import DATE, INT, LONG, cast_to, build_schema
from tillsight.sources.scratch import materialize
from tillsight.sources.small_tables import create_literal_df

CELL_KEYS = ("cohort_month", "cohort_index")
COHORT_COUNTS_SCHEMA = build_schema(
    cohort_month=DATE, cohort_index=INT, active_customers=LONG
)


def orders_with_signup(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join signup_date onto orders, dropping rows without an order_date or signup_date."""
    signups = accounts.select("customer_id", "signup_date").filter(
        all_not_null("signup_date")
    )
    return orders.filter(all_not_null("order_date")).join(signups, "customer_id")


def cohort_index(orders: DataFrame) -> DataFrame:
    """Add ``cohort_month`` and ``cohort_index``, derived from signup_date and order_date."""
    return orders.withColumns(
        {
            "cohort_month": month_start("signup_date"),
            "cohort_index": month_diff("signup_date", "order_date"),
        }
    )


def _aggregate_cohort_cells(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate distinct buyers and revenue per cohort cell.

    Orders are pre-aggregated to one row per customer and month. This avoids join skew from
    high-volume customers and makes the row count equal to the distinct buyer count.
    """
    return (
        orders.groupBy("customer_id", month_start("order_date").alias("order_date"))
        .agg(F.sum("order_value").alias("revenue"))
        .transform(orders_with_signup, accounts)
        .transform(cohort_index)
        .groupBy(*CELL_KEYS)
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )


def cohort_counts(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the exact distinct buyer count for each non-empty cohort cell."""
    return _aggregate_cohort_cells(orders, accounts).drop("revenue")


def cohort_retention(counts: DataFrame) -> DataFrame:
    """Add ``retention``: a cell's buyers divided by its cohort's baseline, rounded to 3 decimals.

    The baseline is the cohort's buyer count (not its signup count) at the smallest index across
    all cohorts. Retention can therefore exceed 1, and is null for a cohort with no baseline buyers.
    """
    buyers_at_base_index = F.when(
        F.col("cohort_index") == F.col("base_index"), F.col("active_customers")
    )
    base_buyers = F.max(buyers_at_base_index).over(Window.partitionBy("cohort_month"))
    return (
        counts.withColumn(
            "base_index", F.min("cohort_index").over(Window.partitionBy())
        )
        .withColumn(
            "retention",
            round_half_even(safe_divide("active_customers", base_buyers), 3),
        )
        .drop("base_index")
    )


def cohort_matrix(
    retention: DataFrame, max_cohorts: int = 12, max_ages: int = 7
) -> DataFrame:
    """Return retention for the earliest cohorts and lowest observed ages; empty cells are 0."""
    all_ages = F.sort_array(F.collect_set("cohort_index").over(Window.partitionBy()))
    return (
        retention.withColumn("ages", F.slice(all_ages, 1, max_ages))
        .groupBy("cohort_month", "ages")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("cohort_index", "retention"))
            ).alias("row")
        )
        .orderBy("cohort_month")
        .limit(max_cohorts)
        .withColumn("cohort_index", F.explode("ages"))
        .select(
            cohort_label("cohort_month").alias("cohort"),
            "cohort_index",
            F.coalesce(F.col("row")[F.col("cohort_index")], F.lit(0.0)).alias(
                "retention"
            ),
        )
    )


def cohort_pivot(counts: DataFrame, ages: Sequence[int] | None = None) -> DataFrame:
    """Pivot buyer counts to one row per cohort and one column per age.

    Defaults to all observed ages, subject to the ``spark.sql.pivotMaxValues`` limit.
    """
    cohorts = (materialize(counts) if ages is None else counts).groupBy("cohort_month")
    return cohorts.pivot("cohort_index", ages and list(ages)).max("active_customers")


def cohort_unpivot(wide_df: DataFrame) -> DataFrame:
    """Unpivot a wide cohort table to one row per cell, preserving nulls for empty cells."""
    if wide_df.columns == ["cohort_month"]:
        return create_literal_df(wide_df.sparkSession, [], COHORT_COUNTS_SCHEMA)
    cells = wide_df.unpivot("cohort_month", None, "cohort_index", "active_customers")
    return cast_to(cells, COHORT_COUNTS_SCHEMA)


def cohort_lifetime_value(
    orders: DataFrame, accounts: DataFrame, snapshot: Column
) -> DataFrame:
    """Compute the active share of signups and cumulative revenue per signup for each cell to date.

    Revenue from before a customer's signup month is included in the cumulative value from age 0.
    """
    cohorts = (
        accounts.filter(all_not_null("signup_date"))
        .groupBy(month_start("signup_date").alias("cohort_month"))
        .agg(F.count("*").alias("signups"))
        .withColumn("age", month_diff("cohort_month", F.date_sub(snapshot, 1)))
    )
    all_cells = cohorts.filter(F.col("age") >= 0).withColumn(
        "cohort_index", F.explode(F.sequence(F.lit(0), "age"))
    )
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy("cohort_month").orderBy("cohort_index")
    )
    return (
        all_cells.unionByName(
            _aggregate_cohort_cells(orders, accounts), allowMissingColumns=True
        )
        .groupBy(*CELL_KEYS)
        .agg(
            F.max("signups").alias("signups"),
            safe_divide(total("active_customers"), F.max("signups")).alias(
                "active_share"
            ),
            total("revenue").alias("revenue"),
        )
        .withColumn("value_per_signup", safe_divide(cumulative_revenue, "signups"))
        .filter(all_not_null("signups"))
    )
