"""Customer spend forecasting: expected order count times expected order value.

Each customer's order rate is estimated with exponential time decay, then scaled by a calibration
factor that depends on how overdue their next order is and how many orders they have placed. The
factor is estimated per (overdue, frequency) cell from the orders after two earlier cutoffs: one
horizon ago for trend, and one year ago for seasonality. Every step aggregates over all customers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.nulls import all_not_null
from tillsight.functions.numbers import as_double, safe_divide, total
from tillsight.operators.churn import INACTIVE_DAYS
from tillsight.operators.spread import aggregate_by_key
from tillsight.sources.scratch import stage

# An order's weight in the order rate decays to 1/e in this many days.
DECAY_DAYS = 240
# Added to a customer's observation period so that a single recent order does not inflate the rate.
GRACE_DAYS = 30
# Pseudo-counts that shrink order values toward the global mean and calibration factors toward 1.
PRIOR_ORDERS = 2
CELL_PRIOR_ORDERS = 10

_DAYS_PER_YEAR = 365
_CELL_KEYS = ["overdue_band", "frequency_band"]


def _build_buyer_snapshots(
    orders: DataFrame, cutoff: Column, horizon_days: int
) -> DataFrame:
    """Snapshot buyers ``back`` days before the cutoff, with actuals for the following horizon."""
    age = F.col("age")
    frequency = F.col("frequency")
    order_value = F.col("order_value")
    is_past = age > 0
    in_horizon = age.between(1 - horizon_days, 0)
    exposure_days = DECAY_DAYS * (
        1 - F.exp(-(F.col("oldest") + GRACE_DAYS) / DECAY_DAYS)
    )
    mean_order_gap = (F.col("oldest") - F.col("recency") + GRACE_DAYS) / frequency
    lookback_days = {0, horizon_days, max(horizon_days, _DAYS_PER_YEAR)}
    return (
        orders.filter(all_not_null("customer_id", "order_date"))
        .withColumn("back", F.explode(F.lit(sorted(lookback_days))))
        .withColumn("age", F.datediff(cutoff, "order_date") - F.col("back"))
        .groupBy("customer_id", "back")
        .agg(
            F.count_if(is_past).alias("frequency"),
            total(F.when(is_past, order_value)).alias("monetary"),
            F.min(F.when(is_past, age)).alias("recency"),
            F.max(age).alias("oldest"),
            # Sum as decimals so that the result does not depend on row order.
            F.sum(
                F.when(is_past, F.exp(-age / DECAY_DAYS).cast("decimal(13,12)"))
            ).alias("faded"),
            F.count_if(in_horizon).alias("placed"),
            total(F.when(in_horizon, order_value)).alias("actual"),
        )
        .filter(frequency > 0)
        .withColumns(
            {
                "at_pace": horizon_days * safe_divide("faded", exposure_days),
                "overdue_band": F.floor(
                    2 * F.log2(1 + F.col("recency") / mean_order_gap)
                ),
                "frequency_band": F.floor(F.log2(frequency)),
            }
        )
    )


def predict_spend(
    orders: DataFrame, cutoff: Column, horizon_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Return past, actual and predicted spend for each customer who ordered before ``cutoff``.

    The horizon starts at the cutoff. Orders on or after it never influence ``predicted``, which is
    non-negative. ``orders`` is read more than once, so it should be staged.
    """
    snapshots = stage(
        aggregate_by_key(
            orders,
            "customer_id",
            lambda df: _build_buyer_snapshots(df, cutoff, horizon_days),
        )
    )
    current, historical = (
        snapshots.filter(condition) for condition in ("back = 0", "back > 0")
    )
    factor = safe_divide(
        F.sum("placed") + CELL_PRIOR_ORDERS, F.sum("at_pace") + CELL_PRIOR_ORDERS
    )
    calibration = historical.groupBy(_CELL_KEYS).agg(factor.alias("share"))
    past_spend = F.greatest("monetary", F.lit(0))
    global_mean_value = current.agg(
        safe_divide(F.sum(past_spend), F.sum("frequency"))
    ).scalar()
    smoothed_spend = as_double(past_spend) + PRIOR_ORDERS * global_mean_value
    expected_order_value = smoothed_spend / (F.col("frequency") + PRIOR_ORDERS)
    predicted = (
        F.col("at_pace") * F.coalesce("share", F.lit(1.0)) * expected_order_value
    )
    # Both bands are logarithms of 64-bit numbers, so the table is small enough to broadcast.
    return current.join(F.broadcast(calibration), _CELL_KEYS, "left").select(
        "customer_id",
        cutoff.alias("cutoff"),
        "monetary",
        "actual",
        predicted.alias("predicted"),
    )


def spend_forecast(
    orders: DataFrame, snapshot: Column, horizon_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Return a ``forecast`` from the snapshot date and a ``backtest`` from one horizon earlier."""
    orders = stage(orders.select("customer_id", "order_date", "order_value"))
    forecast = predict_spend(orders, snapshot, horizon_days).drop("actual")
    backtest = predict_spend(orders, F.date_sub(snapshot, horizon_days), horizon_days)
    return backtest.select(F.lit("backtest").alias("kind"), "*").unionByName(
        forecast.withColumn("kind", F.lit("forecast")), allowMissingColumns=True
    )
