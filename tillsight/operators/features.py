"""Customer behaviour features and labelled tables for training churn models.

There are two tables. In the training table, features and label share one snapshot, so the
features overlap the 90-day label window and a model fitted to it is descriptive. The forward
table computes its features from before the label window, so a model fitted to it is predictive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.nulls import all_not_null
from tillsight.functions.numbers import mean, safe_divide, total
from tillsight.operators.churn import (
    INACTIVE_DAYS,
    churn_eligible,
    join_account_features,
    label_customers,
)
from tillsight.operators.orders import order_baskets, snapshot_date_col
from tillsight.operators.ranking import rank_labels
from tillsight.operators.spread import aggregate_by_key
from tillsight.sources.scratch import materialize, stage

# distinct_categories is the maximum for a single basket, not a lifetime count. avg_discount_used
# weights every order equally, regardless of its line count.
BEHAVIOUR_FEATURES = (
    "frequency",
    "monetary",
    "avg_order_value",
    "distinct_categories",
    "avg_discount_used",
    "tenure_days",
)
# Recency defines the training table's label and would leak it, so only the forward table uses it.
TRAINING_FEATURES = (*BEHAVIOUR_FEATURES, "region_enc")
FORWARD_FEATURES = (*BEHAVIOUR_FEATURES, "recency", "region_enc")

_DISCOUNT_SCALE = 1e15


def to_discount_units(discount: Column) -> Column:
    """Convert a discount to fixed-point units, which sum deterministically, unlike doubles."""
    return F.rint(discount * _DISCOUNT_SCALE).cast("long").cast("decimal(28,0)")


def mean_discount(total_units: Column, order_count: Column) -> Column:
    """Compute the mean discount per order from a sum of :func:`to_discount_units` values."""
    return safe_divide(total_units, order_count) / _DISCOUNT_SCALE


def _profile_aggregates(condition: Column) -> list[Column]:
    """Build the feature aggregates over baskets that match ``condition``."""
    order_value, n_categories, discount, order_date = (
        F.when(condition, F.col(name))
        for name in ("order_value", "n_categories", "avg_discount", "order_date")
    )
    discount_units = to_discount_units(discount)
    return [
        F.count_if(condition).alias("frequency"),
        total(order_value).alias("monetary"),
        mean(order_value).alias("avg_order_value"),
        F.max(n_categories).alias("distinct_categories"),
        mean_discount(F.sum(discount_units), F.count(discount_units)).alias(
            "avg_discount_used"
        ),
        F.max(order_date).alias("last_order"),
    ]


def _aggregate_by_customer(baskets: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate baskets by customer. They are read more than once, so use :func:`stage_baskets`."""
    customer_baskets = baskets.filter(all_not_null("customer_id"))
    return aggregate_by_key(
        customer_baskets,
        "customer_id",
        lambda df: df.groupBy("customer_id").agg(*aggregates),
    )


def customer_features(baskets: DataFrame) -> DataFrame:
    """Compute order count, spend, basket breadth, mean discount and last order date per buyer."""
    return _aggregate_by_customer(baskets, *_profile_aggregates(F.lit(True)))


def eligible_profiles(
    lines: DataFrame, accounts: DataFrame, baskets: DataFrame | None = None
) -> DataFrame:
    """Return the behaviour features, region and churn label of every eligible customer.

    Pass the output of :func:`stage_baskets` as ``baskets``, if available, to avoid recomputing it.
    """
    features = customer_features(stage_baskets(lines) if baskets is None else baskets)
    labelled = label_customers(features, accounts, snapshot_date_col(lines))
    return labelled.select("customer_id", *BEHAVIOUR_FEATURES, "region", "churned")


def build_region_codes(customers: DataFrame) -> DataFrame:
    """Assign zero-based codes to the distinct non-null regions in lexicographic order.

    The codes are staged so that Spark knows their size and can avoid shuffling customers by region.
    """
    regions = customers.select("region").filter(all_not_null("region")).distinct()
    ranked = rank_labels(regions, number=["region"])
    return stage(ranked.select("region", (F.col("number") - 1).alias("region_enc")))


def encode_region(customers: DataFrame, region_codes: DataFrame) -> DataFrame:
    """Add ``region_enc``. Null and unseen regions get the code after the last known one."""
    unknown_code = region_codes.agg(F.count("*").cast("int")).scalar()
    return customers.join(region_codes, "region", "left").withColumn(
        "region_enc", F.coalesce("region_enc", unknown_code)
    )


def build_training_table(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build the training features and churn label for every eligible customer."""
    eligible = materialize(eligible_profiles(lines, accounts))
    encoded = encode_region(eligible, build_region_codes(eligible))
    return encoded.select("customer_id", *TRAINING_FEATURES, "churned")


def stage_baskets(lines: DataFrame) -> DataFrame:
    """Stage the order-level feature inputs for reuse across multiple cutoffs."""
    return stage(order_baskets(lines).drop("order_id", "region"))


def profiles_as_of(
    baskets: DataFrame,
    accounts: DataFrame,
    cutoff: Column,
    horizon_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Compute point-in-time features for customers eligible at ``cutoff``, from orders before it.

    ``churned`` is 1 if the customer has no order in the ``horizon_days`` starting on the cutoff.
    Customers with no order before the cutoff have frequency 0.
    """
    days_ahead = F.col("days_ahead")
    has_order_in_horizon = F.count_if(days_ahead.between(0, horizon_days - 1)) > 0
    features = _aggregate_by_customer(
        baskets.withColumn("days_ahead", F.datediff("order_date", cutoff)),
        *_profile_aggregates(days_ahead < 0),
        (~has_order_in_horizon).cast("int").alias("churned"),
    )
    return (
        join_account_features(features, accounts, cutoff)
        .transform(churn_eligible, horizon_days)
        .select(
            "customer_id",
            cutoff.alias("cutoff"),
            *BEHAVIOUR_FEATURES,
            "recency",
            "region",
            "churned",
        )
    )


def build_forward_table(
    baskets: DataFrame,
    accounts: DataFrame,
    snapshot: Column,
    horizon_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Build buyer features as of ``horizon_days`` before ``snapshot``, labelled by later orders."""
    cutoff = F.date_sub(snapshot, horizon_days)
    return profiles_as_of(baskets, accounts, cutoff, horizon_days).filter(
        F.col("frequency") > 0
    )


def current_profiles(
    baskets: DataFrame, accounts: DataFrame, snapshot: Column
) -> DataFrame:
    """Return the forward table's features for customers eligible at ``snapshot``, for scoring."""
    return profiles_as_of(baskets, accounts, snapshot).drop("cutoff", "churned")
