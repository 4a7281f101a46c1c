"""Data quality checks on the analysis inputs, and reconciliation of revenue totals."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.money import net_revenue, price_limits
from tillsight.functions.months import month_start
from tillsight.functions.nulls import all_not_null
from tillsight.functions.numbers import total
from tillsight.operators.orders import order_rollup
from tillsight.operators.pricing import category_lookup
from tillsight.operators.spread import attach_by_key
from tillsight.schemas import ORDER_LINES, TEXT, build_schema
from tillsight.sources.scratch import stage
from tillsight.sources.small_tables import create_literal_df

NO_ORDERS = "no_orders"
BREAKDOWNS = ("month", "category", "region", "customer", "cohort")


def line_checks() -> dict[str, Column]:
    """Return each check's failure condition. A comparison with null does not count as a failure."""
    min_price, max_price = price_limits()
    return {
        "null_field": ~all_not_null(*ORDER_LINES.names),
        "unknown_customer": F.col("customer_id").isNotNull()
        & F.col("has_account").isNull(),
        "before_signup": F.col("order_date") < F.col("signup_date"),
        "region_mismatch": F.col("region") != F.col("home_region"),
        "order_conflict": F.col("in_conflict"),
        "unknown_category": F.col("category").isNotNull()
        & F.col("listed_margin").isNull(),
        "margin_mismatch": F.col("margin_pct") != F.col("listed_margin"),
        "price_out_of_range": ~F.col("unit_price").between(min_price, max_price),
        "quantity_below_one": F.col("quantity") < 1,
    }


def find_conflicting_orders(lines: DataFrame) -> DataFrame:
    """Return orders whose lines have conflicting customers, dates or regions."""
    mismatches = (
        F.min(name) != F.max(name) for name in ("customer_id", "order_date", "region")
    )
    orders = lines.groupBy("order_id").agg(reduce(or_, mismatches).alias("in_conflict"))
    return orders.filter("in_conflict")


def find_invalid_lines(
    lines: DataFrame, accounts: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return lines that fail any check, with the names of those checks in ``failed_checks``."""
    account_lookup = accounts.select(
        "customer_id",
        "signup_date",
        F.col("region").alias("home_region"),
        F.lit(True).alias("has_account"),
    )
    price_list = categories.withColumnRenamed("margin_pct", "listed_margin")
    checks = line_checks()
    failed_checks = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in checks.items()))
    )
    # Stage the conflicts so that Spark can either broadcast them or split a skewed order's lines.
    conflicts = stage(find_conflicting_orders(lines))
    join_keys = lines.select("order_id", "customer_id")
    return (
        lines.transform(attach_by_key, conflicts, "order_id", join_keys)
        .transform(attach_by_key, account_lookup, "customer_id", join_keys)
        .transform(category_lookup, price_list)
        .filter(reduce(or_, checks.values()))
        .select(*lines.columns, failed_checks.alias("failed_checks"))
    )


def find_accounts_without_orders(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return accounts with no order lines, flagged as ``no_orders`` in ``failed_checks``."""
    buyers = lines.select("customer_id").distinct()
    return accounts.join(buyers, "customer_id", "anti").withColumn(
        "failed_checks", F.lit([NO_ORDERS])
    )


def line_revenue_audit(lines: DataFrame) -> DataFrame:
    """Return lines whose booked revenue is null or differs from the recomputed revenue."""
    pricing_cols = ["unit_price", "quantity", "discount_pct"]
    return (
        lines.filter(all_not_null(*pricing_cols))
        .select("order_id", "order_date", "category", *pricing_cols, "revenue")
        .withColumn("expected_revenue", net_revenue())
        .filter(~F.col("revenue").eqNullSafe(F.col("expected_revenue")))
        .withColumn("difference", F.col("revenue") - F.col("expected_revenue"))
    )


def revenue_reconciliation(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the covered and omitted revenue for each report breakdown."""
    measure_cols = ["lines", "revenue"]
    sum_aggs = [F.sum(name).alias(name) for name in measure_cols]
    line_totals = (
        lines.groupBy(month_start("order_date").alias("month"), "category", "region")
        .agg(F.count("*").alias("lines"), F.sum("revenue").alias("revenue"))
        .withColumn("month", F.col("month").cast("string"))
    )
    cohort = F.when(F.col("dated"), month_start("signup_date").cast("string"))
    customer_totals = (
        order_rollup(lines, F.count("*").alias("lines"))
        .withColumnRenamed("order_value", "revenue")
        .groupBy("customer_id", F.col("order_date").isNotNull().alias("dated"))
        .agg(*sum_aggs)
        .join(accounts, "customer_id", "left")
        .select(
            *measure_cols,
            F.col("customer_id").alias("customer"),
            cohort.alias("cohort")
        )
    )
    group_totals = (
        line_totals.unpivot(measure_cols, None, "breakdown", "group")
        .unionByName(customer_totals.unpivot(measure_cols, None, "breakdown", "group"))
        .groupBy("breakdown", "group")
        .agg(*sum_aggs)
    )
    all_breakdowns = create_literal_df(
        lines.sparkSession,
        ([name] for name in BREAKDOWNS),
        build_schema(breakdown=TEXT),
    )
    is_covered = F.col("group").isNotNull()
    return (
        group_totals.unionByName(all_breakdowns, allowMissingColumns=True)
        .groupBy("breakdown")
        .agg(
            F.count("group").alias("group_count"),
            total(F.when(is_covered, F.col("revenue"))).alias("covered_revenue"),
            total(F.when(~is_covered, F.col("lines"))).alias("omitted_lines"),
            total(F.when(~is_covered, F.col("revenue"))).alias("omitted_revenue"),
            total("revenue").alias("total_revenue"),
        )
    )
