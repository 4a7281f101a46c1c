"""Evaluate churn scores against observed customer outcomes.

The operators take labelled *predictions*: rows with a ``score`` and a 0/1 ``churned`` label.
Metrics are computed over all rows, or separately for each group in ``group_by``. ROC curves and
AUC values are exact, however close the scores are.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.months import date_of_day
from tillsight.functions.nulls import all_not_null
from tillsight.functions.numbers import (
    quantile_bucket,
    safe_divide,
    round_half_even,
    total,
)
from tillsight.operators.churn import INACTIVE_DAYS
from tillsight.operators.ranking import range_partition, running_sums, with_position
from tillsight.sources.scratch import materialize

CHURN_THRESHOLD = 0.5
CHART_POINTS = 50


def label_scores(
    risk_scores: DataFrame, lines: DataFrame, horizon_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Label distinct valid scores ``churned`` if the horizon starting on scored_on has no purchase.

    Dates are split into blocks of ``horizon_days``, so a horizon spans the end of one block and
    the start of the next. It contains a purchase if and only if it contains the customer's first
    or last purchase in either block, which takes two lookups regardless of purchase volume. Only
    lines dated from the start of the first horizon to the end of the last are read.
    """

    def get_block_index(date_col: str) -> Column:
        return F.floor(F.unix_date(date_col) / horizon_days)

    valid_scores = risk_scores.filter(F.col("score").between(0, 1))
    scored_day = F.unix_date("scored_on")
    day_range = valid_scores.agg(
        F.min(scored_day), F.max(scored_day) + horizon_days - 1
    ).first()
    lines_in_range = lines.filter(
        F.col("order_date").between(*map(date_of_day, day_range))
    )
    blocks = lines_in_range.groupBy(
        "customer_id", get_block_index("order_date").alias("block")
    ).agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    horizon = F.col("scored_on"), F.date_add("scored_on", horizon_days - 1)
    has_purchase = F.col("first").between(*horizon) | F.col("last").between(*horizon)
    predictions = valid_scores.distinct().withColumn("churned", F.lit(1))
    for block_offset in (0, 1):
        predictions = (
            predictions.withColumn("block", get_block_index("scored_on") + block_offset)
            .join(blocks, ["customer_id", "block"], "left")
            .withColumn("churned", F.when(has_purchase, 0).otherwise(F.col("churned")))
            .drop("block", "first", "last")
        )
    return predictions


def confusion_matrix(
    predictions: DataFrame,
    group_by: Sequence[str] = (),
    threshold: float = CHURN_THRESHOLD,
) -> DataFrame:
    """Count tn, fp, fn and tp, predicting churn for scores above ``threshold``."""
    churned = F.col("churned") == 1
    predicted = F.col("score") > threshold
    return predictions.groupBy(*group_by).agg(
        F.count_if(~churned & ~predicted).alias("tn"),
        F.count_if(~churned & predicted).alias("fp"),
        F.count_if(churned & ~predicted).alias("fn"),
        F.count_if(churned & predicted).alias("tp"),
    )


def classification_metrics(confusion: DataFrame) -> DataFrame:
    """Add accuracy and the churned class's precision, recall and f1. Undefined metrics are 0."""
    tn, fp, fn, tp = map(F.col, ("tn", "fp", "fn", "tp"))
    metrics = {
        "accuracy": safe_divide(tp + tn, tn + fp + fn + tp),
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }
    return confusion.withColumns(
        {
            name: round_half_even(F.zeroifnull(metric), 4)
            for name, metric in metrics.items()
        }
    )


def class_counts_by_score(
    predictions: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct score, collapsing ties into one row."""
    return predictions.groupBy(*group_by, "score").agg(
        F.count_if(F.col("churned") == 1).alias("positives"),
        F.count_if(F.col("churned") == 0).alias("negatives"),
    )


def roc_auc_agg() -> Column:
    """Build the ROC AUC aggregate over per-score class counts and cumulative positives ``tp``.

    Each positive-negative pair counts as 1 if the positive scores higher and 0.5 if they tie.
    Pair counts use decimals because billions of rows would overflow a long.
    """
    negatives = F.col("negatives").cast("decimal(18,0)")
    concordant_half_pairs = F.sum(negatives * (2 * F.col("tp") - F.col("positives")))
    return safe_divide(
        concordant_half_pairs, F.sum(negatives) * (2 * F.sum("positives"))
    )


def roc_auc(predictions: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute n_churned, n_stayed and ROC AUC. The AUC is null unless both classes are present."""
    score_counts = range_partition(
        class_counts_by_score(predictions, group_by), [-F.col("score")], group_by
    )
    return (
        running_sums(score_counts, {"tp": F.col("positives")}, group_by)
        .groupBy(*group_by)
        .agg(
            total("positives").alias("n_churned"),
            total("negatives").alias("n_stayed"),
            round_half_even(roc_auc_agg(), 4).alias("roc_auc"),
        )
    )


def compute_roc_curve(
    predictions: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ROC curve as position, threshold, fpr and tpr, plus its length in ``points``.

    The origin is at position 0, followed by one point per distinct score in descending order.
    Intermediate points with identical incoming and outgoing steps are redundant and are dropped.
    """
    cumulative_counts = running_sums(
        range_partition(
            class_counts_by_score(predictions, group_by), [-F.col("score")], group_by
        ),
        {"tp": F.col("positives"), "fp": F.col("negatives")},
        group_by,
        look_ahead=["positives", "negatives"],
    )
    is_first = (F.col("tp") == F.col("positives")) & (F.col("fp") == F.col("negatives"))
    is_redundant = F.struct("positives", "negatives").eqNullSafe(F.col("next"))
    vertices = cumulative_counts.filter(is_first | ~is_redundant).drop(
        "positives", "negatives", "next"
    )
    ranked = with_position(materialize(vertices), group_by)

    def build_point(
        position: Column, threshold: Column, fp: Column, tp: Column
    ) -> Column:
        return F.struct(
            position.cast("long").alias("position"),
            threshold.cast("double").alias("threshold"),
            safe_divide(fp, "fp_total").alias("fpr"),
            safe_divide(tp, "tp_total").alias("tpr"),
        )

    vertex = build_point(*map(F.col, ("position", "score", "fp", "tp")))
    origin = build_point(*map(F.lit, (0, None, 0, 0)))
    with_origin = F.when(F.col("position") == 1, F.array(origin, vertex)).otherwise(
        F.array(vertex)
    )
    return ranked.select(
        *group_by, F.inline(with_origin), (F.col("group_size") + 1).alias("points")
    )


def downsample_roc_curve(
    curve: DataFrame, group_by: Sequence[str] = (), chart_points: int = CHART_POINTS
) -> DataFrame:
    """Downsample a curve to at most ``chart_points`` evenly spaced points, keeping both endpoints.

    Each row is checked against the sample positions independently, so no shuffle is needed.
    """
    last_position = F.col("points") - 1
    last_index = F.least(F.lit(chart_points), F.col("points")) - 1
    spacing = last_position / last_index

    def matches_position(index: Column) -> Column:
        sample_position = F.when(index == last_index, last_position).otherwise(
            F.floor(index * spacing)
        )
        return sample_position == F.col("position")

    lower_index = F.floor(F.col("position") / spacing)
    candidates = (lower_index, lower_index + 1)
    index = F.coalesce(
        *(F.when(matches_position(candidate), candidate) for candidate in candidates)
    )
    return curve.select(
        *group_by,
        index.cast("int").alias("position"),
        round_half_even("fpr", 4).alias("fpr"),
        round_half_even("tpr", 4).alias("tpr"),
    ).filter(all_not_null("position"))


def decile_lift(predictions: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute churn count, lift and cumulative gain per score decile, highest risk first."""
    ordered = range_partition(predictions, [-F.col("score"), "customer_id"], group_by)
    decile = quantile_bucket(F.col("position"), F.col("group_size"), 10)
    group_window = Window.partitionBy(*group_by)
    total_churned = F.sum("n_churned").over(group_window)
    base_rate = safe_divide(total_churned, F.sum("cases").over(group_window))
    cumulative_churned = F.sum("n_churned").over(group_window.orderBy("decile"))
    return (
        with_position(ordered, group_by)
        .groupBy(*group_by, decile.alias("decile"))
        .agg(
            F.count("*").alias("cases"),
            F.sum("churned").alias("n_churned"),
            F.avg("score").alias("avg_score"),
        )
        .withColumns(
            {
                "lift": safe_divide(safe_divide("n_churned", "cases"), base_rate),
                "captured_share": safe_divide(cumulative_churned, total_churned),
            }
        )
    )


def calibration(
    predictions: DataFrame, group_by: Sequence[str] = (), num_bands: int = 10
) -> DataFrame:
    """Compare mean score with observed churn rate in equal-width score bands, numbered from 1.

    A model can rank well but be poorly calibrated, which makes a fixed threshold misleading.
    ``brier`` is the band's mean squared difference between score and outcome.
    """
    band = F.least(F.floor(F.col("score") * num_bands) + 1, F.lit(num_bands)).cast(
        "int"
    )
    return predictions.groupBy(*group_by, band.alias("band")).agg(
        F.count("*").alias("cases"),
        F.avg("score").alias("avg_score"),
        F.avg("churned").alias("churn_rate"),
        F.avg((F.col("score") - F.col("churned")) ** 2).alias("brier"),
    )
