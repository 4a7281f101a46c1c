"""Revenue at risk and feature drift monitoring for the churn model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.nulls import all_not_null
from tillsight.functions.numbers import as_double, safe_divide, total
from tillsight.operators.churn import INACTIVE_DAYS
from tillsight.operators.evaluation import CHURN_THRESHOLD
from tillsight.operators.ranking import range_partition, running_sums
from tillsight.operators.spread import deal_by_key


def _daily_spend(orders: DataFrame) -> DataFrame:
    spend = F.sum("order_value").alias("order_value")
    return orders.groupBy("customer_id", "order_date").agg(spend)


def revenue_at_risk(
    predictions: DataFrame,
    rfm: DataFrame,
    orders: DataFrame,
    horizon_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Estimate revenue lost to churn over the next ``horizon_days`` for each RFM segment.

    ``recent_revenue`` is spend over the trailing horizon, floored at 0 for customers whose returns
    exceed their purchases. ``revenue_at_risk`` weights each customer's recent spend by their churn
    probability, so ``lapsed`` customers (inactive beyond the horizon) contribute nothing. Their
    spend in the horizon up to their last order is already lost and reported as ``lapsed_revenue``.

    Buyers without a probability (account missing or too new) are reported as ``unscored``, with
    their recent revenue. ``flagged`` and ``expected_churners`` exclude lapsed customers.
    """
    is_lapsed = F.col("recency") > horizon_days
    probability = F.col("probability")
    age_days = F.datediff("last_order", "order_date") + F.when(is_lapsed, 1).otherwise(
        F.col("recency")
    )
    horizon_spend = total(F.when(age_days <= horizon_days, F.col("order_value")))
    customers = (
        orders.select("customer_id", "order_date", "order_value")
        .transform(deal_by_key, "customer_id", _daily_spend)
        .join(rfm, "customer_id")
        .groupBy("customer_id", "segment", "recency")
        .agg(F.greatest(horizon_spend, F.lit(0)).alias("spend"))
        .join(predictions.select("customer_id", "probability"), "customer_id", "left")
    )
    recent_spend = F.when(~is_lapsed, F.col("spend"))
    return customers.groupBy("segment").agg(
        F.count("*").alias("customers"),
        F.count(probability).alias("scored"),
        F.count_if(probability.isNull()).alias("unscored"),
        F.count_if(is_lapsed).alias("lapsed"),
        F.count_if(~is_lapsed & (probability > CHURN_THRESHOLD)).alias("flagged"),
        total(F.when(~is_lapsed, probability)).alias("expected_churners"),
        total(recent_spend).alias("recent_revenue"),
        total(recent_spend * probability).alias("revenue_at_risk"),
        total(F.when(probability.isNull(), recent_spend)).alias("unscored_revenue"),
        total(F.when(is_lapsed, F.col("spend"))).alias("lapsed_revenue"),
    )


def feature_drift(
    baseline: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each feature's baseline and current means and the distance between its distributions.

    ``distance`` is the exact Kolmogorov-Smirnov statistic: the maximum absolute difference between
    the two empirical CDFs. Null values are excluded.
    """

    def unpivot_features(customers: DataFrame, is_current: bool) -> DataFrame:
        wide = customers.select(
            F.lit(is_current).alias("is_now"), *map(as_double, features)
        )
        return wide.unpivot("is_now", None, "feature", "value").filter(
            all_not_null("value")
        )

    value_counts = (
        unpivot_features(baseline, False)
        .union(unpivot_features(current, True))
        .groupBy("feature", "value")
        .agg(
            F.count_if(~F.col("is_now")).alias("n_before"),
            F.count_if("is_now").alias("n_now"),
        )
    )
    cumulative_counts = running_sums(
        range_partition(value_counts, ["value"], ["feature"]),
        {"before": F.col("n_before"), "now": F.col("n_now")},
        ["feature"],
    )
    cdf_diff = F.abs(
        safe_divide("before", "before_total") - safe_divide("now", "now_total")
    )
    return cumulative_counts.groupBy("feature").agg(
        safe_divide(F.sum(F.col("value") * F.col("n_before")), F.sum("n_before")).alias(
            "mean_before"
        ),
        safe_divide(F.sum(F.col("value") * F.col("n_now")), F.sum("n_now")).alias(
            "mean_now"
        ),
        F.max(cdf_diff).alias("distance"),
    )
