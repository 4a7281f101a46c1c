"""Churn labels and churn rates.

A customer has churned after more than 90 days without an order. Only accounts at least that old
are eligible for the label, since newer ones have not had time to churn.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.months import cohort_label, month_starts, next_month_start
from tillsight.functions.nulls import all_not_null
from tillsight.functions.numbers import safe_divide, round_half_even, total
from tillsight.operators.orders import (
    order_rollup,
    recency_days,
    rfm_base,
    snapshot_date_col,
    tenure_days,
)

INACTIVE_DAYS = 90
CANDIDATE_THRESHOLDS = (30, 60, 90, 120, 180)


def join_account_features(
    buyers: DataFrame, accounts: DataFrame, as_of: Column
) -> DataFrame:
    """Inner join buyers to their accounts and add recency and tenure at ``as_of``."""
    return (
        buyers.join(accounts, "customer_id")
        .transform(recency_days, as_of)
        .transform(tenure_days, as_of)
    )


def churn_eligible(customers: DataFrame, min_tenure: int = INACTIVE_DAYS) -> DataFrame:
    """Filter to customers who signed up at least ``min_tenure`` days ago."""
    return customers.filter(F.col("tenure_days") >= min_tenure)


def churn_label(customers: DataFrame, inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """Add ``churned``: 1 if recency exceeds ``inactive_days``; 0 otherwise or with no dated order."""
    return customers.withColumn(
        "churned", F.when(F.col("recency") > inactive_days, 1).otherwise(0)
    )


def label_customers(
    buyers: DataFrame,
    accounts: DataFrame,
    snapshot: Column,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Return the eligible ``buyers`` with their account columns and churn label."""
    return (
        join_account_features(buyers, accounts, snapshot)
        .transform(churn_eligible, inactive_days)
        .transform(churn_label, inactive_days)
    )


def churn_status(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Label every eligible customer as of the snapshot date of ``lines``."""
    return label_customers(
        rfm_base(order_rollup(lines)), accounts, snapshot_date_col(lines)
    )


def _with_rounded_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "churn_rate", round_half_even(safe_divide("n_churned", "n_eligible"), 4)
    )


def churn_rate(labelled: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return eligible and churned counts and the churn rate to 4 decimals, overall or per group."""
    return (
        labelled.groupBy(*group_by)
        .agg(F.count("*").alias("n_eligible"), total("churned").alias("n_churned"))
        .transform(_with_rounded_rate)
    )


def churn_rate_breakdown(labelled: DataFrame) -> DataFrame:
    """Compute the churn rate overall and by home region, signup cohort and recorded buyer type."""
    dimensions = labelled.select(
        "churned",
        F.lit("all").alias("overall"),
        "region",
        cohort_label("signup_date").alias("cohort"),
        F.col("segment_true").alias("type"),
    )
    unpivoted = dimensions.unpivot("churned", None, "dimension", "label").filter(
        all_not_null("label")
    )
    return churn_rate(unpivoted, ["dimension", "label"])


def threshold_sensitivity(
    customers: DataFrame, thresholds: Sequence[int] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Compute the churn rate at each inactivity threshold from customer recency and tenure."""

    def count_at_threshold(days: int) -> Column:
        is_eligible = F.col("tenure_days") >= days
        return F.struct(
            F.lit(days).alias("inactive_days"),
            F.count_if(is_eligible).alias("n_eligible"),
            F.count_if(is_eligible & (F.col("recency") > days)).alias("n_churned"),
        )

    return (
        customers.agg(F.array(*map(count_at_threshold, thresholds)).alias("thresholds"))
        .select(F.inline("thresholds"))
        .transform(_with_rounded_rate)
    )


def _status_transitions(
    orders: DataFrame, accounts: DataFrame, inactive_days: int
) -> DataFrame:
    """Return the first-of-month dates on which a customer ``entered``, ``lapsed`` or ``returned``.

    Each month with a purchase takes effect on the first of the next month (``seen``), and its last
    order keeps the customer active until ``lapse``. This produces a few rows per purchase month and
    avoids a cross join of customers and calendar months.
    """
    signups = accounts.select("customer_id", "signup_date").filter(
        all_not_null("signup_date")
    )
    eligible_from = next_month_start(F.date_add("signup_date", inactive_days - 1))
    inactive_from = next_month_start(F.date_add("last_order", inactive_days))
    purchase_months = (
        orders.filter(all_not_null("order_date"))
        .groupBy("customer_id", next_month_start("order_date").alias("seen"))
        .agg(F.max("order_date").alias("last_order"))
        .join(signups, "customer_id")
        .withColumn("lapse", F.greatest(inactive_from, eligible_from))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("seen")
    seen, lapse = F.col("seen"), F.col("lapse")
    earlier_lapse = F.col("earlier_lapse")
    next_seen = F.col("next_seen")
    was_churned = earlier_lapse.isNotNull() & (earlier_lapse < seen)
    # With a threshold shorter than a month, a purchase can be stale before it takes effect.
    stays_churned = was_churned & (lapse == seen)
    lapses_before_next = next_seen.isNull() | (lapse < next_seen)
    return (
        purchase_months.withColumns(
            {
                "earlier_lapse": F.lag(lapse).over(customer_window),
                "next_seen": F.lead(seen).over(customer_window),
            }
        )
        .select(
            F.when(earlier_lapse.isNull(), F.greatest(seen, eligible_from)).alias(
                "entered"
            ),
            F.when(lapses_before_next & ~stays_churned, lapse).alias("lapsed"),
            F.when(was_churned & ~stays_churned, seen).alias("returned"),
        )
        .unpivot([], None, "change", "as_of")
        .filter(all_not_null("as_of"))
    )


def monthly_churn_history(
    lines: DataFrame,
    orders: DataFrame,
    accounts: DataFrame,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Compute the churn rate after each month, with newly churned and reactivated counts."""
    calendar = (
        lines.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
        .select(F.explode(month_starts("first", "last")).alias("month"))
        .select(
            F.lit("closed").alias("change"), next_month_start("month").alias("as_of")
        )
    )
    monthly_counts = (
        _status_transitions(orders, accounts, inactive_days)
        .unionByName(calendar)
        .groupBy("as_of")
        .agg(
            *(
                F.count_if(F.col("change") == change).alias(change)
                for change in ("entered", "lapsed", "returned", "closed")
            )
        )
    )
    cumulative_window = Window.orderBy("as_of")
    running_totals = {
        "n_eligible": F.sum("entered").over(cumulative_window),
        "n_churned": F.sum(F.col("lapsed") - F.col("returned")).over(cumulative_window),
    }
    return (
        monthly_counts.withColumns(running_totals)
        .filter(F.col("closed") > 0)
        .select(
            "as_of",
            *running_totals,
            safe_divide("n_churned", "n_eligible").alias("churn_rate"),
            F.col("lapsed").alias("newly_churned"),
            F.col("returned").alias("won_back"),
        )
    )
