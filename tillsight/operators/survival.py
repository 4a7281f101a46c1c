"""Kaplan-Meier survival analysis of the time until a buyer first churns.

Buyers who have not churned yet are *right-censored*: they count as at risk only for as long as they
have been observed. Excluding them, or treating them as churned, would underestimate survival.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.numbers import safe_divide
from tillsight.operators.churn import INACTIVE_DAYS
from tillsight.operators.purchase_gaps import purchase_days, with_next_purchase


def lifetimes(
    orders: DataFrame, snapshot: Column, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Return each buyer's days from first purchase to first churn, or the snapshot if censored."""
    gap_days = F.coalesce("gap_days", F.datediff(snapshot, "order_date"))
    churn_date = F.when(
        gap_days > inactive_days, F.date_add("order_date", inactive_days + 1)
    )
    return (
        with_next_purchase(purchase_days(orders))
        .withColumn("lapse", churn_date)
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first"), F.min("lapse").alias("lapse"))
        .select(
            "customer_id",
            F.datediff(F.coalesce("lapse", snapshot), "first").alias("duration_days"),
            F.col("lapse").isNotNull().alias("has_lapsed"),
        )
    )


def survival_curves(buyers: DataFrame, group_col: str) -> DataFrame:
    """Estimate survival probability by group and duration from the output of :func:`lifetimes`."""
    has_lapsed = F.col("has_lapsed")
    window = Window.partitionBy(group_col)
    at_risk_window = window.orderBy(F.desc("duration_days"))
    at_risk = F.sum(F.col("lapsed") + F.col("censored")).over(at_risk_window)
    survival = F.product(1 - safe_divide("lapsed", "at_risk")).over(
        window.orderBy("duration_days")
    )
    return (
        buyers.groupBy(group_col, "duration_days")
        .agg(
            F.count_if(has_lapsed).alias("lapsed"),
            F.count_if(~has_lapsed).alias("censored"),
        )
        .select(
            group_col, "duration_days", at_risk.alias("at_risk"), "lapsed", "censored"
        )
        .withColumn("survival", survival)
    )
