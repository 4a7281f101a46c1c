"""Approximate metrics from mergeable sketches, whose size is fixed regardless of row count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.months import month_start
from tillsight.functions.nulls import all_not_null
from tillsight.functions.numbers import mean
from tillsight.operators.churn import INACTIVE_DAYS
from tillsight.operators.cohorts import CELL_KEYS, cohort_index, orders_with_signup
from tillsight.operators.evaluation import roc_auc_agg, class_counts_by_score
from tillsight.sources.scratch import materialize

# 2^14 HyperLogLog (HLL) registers give a standard error of 0.8%.
SKETCH_BITS = 14

# Limits the relative rank error of approximate quantiles to 1 / 2,000.
QUANTILE_ACCURACY = 2_000
ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Approximating a class by this many quantiles shifts its score distribution by at most
# 1 / (2 * 500) + 1 / 2,000, so the combined AUC error from both classes is at most 0.003.
AUC_QUANTILES = 500


def _buyer_sketch() -> Column:
    """Build an HLL sketch of customer IDs, hashed first because the sketch skips empty strings."""
    return F.hll_sketch_agg(F.xxhash64("customer_id"), SKETCH_BITS)


def cohort_buyers(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute exact line counts and approximate distinct buyers per cohort cell.

    Each line is assigned to a cell by its own customer_id and order_date. Lines are pre-aggregated
    per customer and month to avoid skew in the signup date join. After the join, only one sketch
    per cell and task is shuffled.
    """
    return (
        lines.groupBy("customer_id", month_start("order_date").alias("order_date"))
        .count()
        .transform(orders_with_signup, accounts)
        .transform(cohort_index)
        .groupBy(*CELL_KEYS)
        .agg(
            F.sum("count").alias("line_count"),
            F.hll_sketch_estimate(_buyer_sketch()).alias("active_customers"),
        )
    )


def active_buyers(lines: DataFrame, window_days: int = INACTIVE_DAYS) -> DataFrame:
    """Compute exact line counts and approximate distinct buyers per region and trailing window.

    Lines are aggregated into daily sketches, and dates are split into blocks of ``window_days``.
    Each day's window is the *head* (prefix) of its block plus the *tail* (suffix) of the previous
    one. Heads accumulate forward and tails backward, so each day takes three sketch merges
    instead of ``window_days``.
    """
    daily_sketches = materialize(
        lines.filter(all_not_null("customer_id", "order_date", "region"))
        .groupBy("region", F.unix_date("order_date").alias("day"))
        .agg(F.count("*").alias("lines"), _buyer_sketch().alias("buyers"))
    )
    day = F.col("day")
    block_start = F.col("block_start")
    current_block = day - F.pmod(day, F.lit(window_days))
    calendar = (
        daily_sketches.select(
            "region", F.explode(F.array(current_block, current_block + window_days))
        )
        .toDF("region", "block_start")
        .distinct()
        .withColumn(
            "day", F.explode(F.sequence(block_start, block_start + window_days - 1))
        )
    )
    heads = daily_sketches.toDF("region", "day", "head_lines", "head_buyers")
    # Shift each day to the end of the last window that contains it, as tails accumulate backward.
    # A block's first day is already in all of that block's heads, so it is excluded from tails.
    tails = (
        daily_sketches.filter(day != current_block)
        .withColumn("day", day + window_days - 1)
        .toDF("region", "day", "tail_lines", "tail_buyers")
    )
    block_window = Window.partitionBy("region", "block_start")
    running_aggs = {}
    for side, sort_order in (("head", day.asc()), ("tail", day.desc())):
        running_window = block_window.orderBy(sort_order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_aggs[f"{side}_lines"] = F.zeroifnull(
            F.sum(f"{side}_lines").over(running_window)
        )
        running_aggs[f"{side}_buyers"] = F.hll_union_agg(f"{side}_buyers").over(
            running_window
        )
    merged_sketch = (
        F.when(F.col("tail_lines") == 0, F.col("head_buyers"))
        .when(F.col("head_lines") == 0, F.col("tail_buyers"))
        .otherwise(F.hll_union("head_buyers", "tail_buyers"))
    )
    latest_day = lines.agg(F.unix_date(F.max("order_date"))).scalar()
    return (
        calendar.join(heads, ["region", "day"], "left")
        .join(tails, ["region", "day"], "left")
        .withColumns(running_aggs)
        .withColumn("line_count", F.col("head_lines") + F.col("tail_lines"))
        .filter((F.col("line_count") > 0) & (day <= latest_day))
        .select(
            "region",
            F.date_from_unix_date(day).alias("as_of"),
            "line_count",
            F.hll_sketch_estimate(merged_sketch).alias("active_buyers"),
        )
    )


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Compute order count, exact mean value and approximate quantiles per month and region."""
    quantiles = F.percentile_approx(
        "order_value", list(ORDER_VALUE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        orders.filter(all_not_null("order_date", "region"))
        .groupBy(F.last_day("order_date").alias("month_end"), "region")
        .agg(
            F.count("*").alias("orders"),
            mean("order_value").alias("avg_order_value"),
            *(quantiles[i].alias(name) for i, name in enumerate(ORDER_VALUE_QUANTILES)),
        )
    )


def estimated_auc(predictions: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Estimate ROC AUC within 0.003, with exact n_churned and n_stayed, without a full sort.

    Each class is approximated by evenly spaced quantiles of its scores. Unlike fixed-width bins,
    quantiles adapt to clustered scores and preserve ties.
    """
    probabilities = [(rank + 0.5) / AUC_QUANTILES for rank in range(AUC_QUANTILES)]
    class_quantiles = predictions.groupBy(*group_by, "churned").agg(
        F.count("*").alias("size"),
        F.percentile_approx("score", probabilities, QUANTILE_ACCURACY).alias("scores"),
    )
    group_window = Window.partitionBy(*group_by)
    class_sizes = {
        "n_churned": F.sum(F.col("size") * F.col("churned")).over(group_window),
        "n_stayed": F.sum(F.col("size") * (1 - F.col("churned"))).over(group_window),
    }
    quantile_scores = class_quantiles.withColumns(class_sizes).withColumn(
        "score", F.explode("scores")
    )
    return (
        class_counts_by_score(quantile_scores, [*group_by, *class_sizes])
        .withColumn(
            "tp", F.sum("positives").over(group_window.orderBy(F.desc("score")))
        )
        .groupBy(*group_by, *class_sizes)
        .agg(roc_auc_agg().alias("roc_auc"))
    )
