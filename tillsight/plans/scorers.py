"""Queries that evaluate external churn scorers against observed customer outcomes."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import estimates, evaluation
from tillsight.sources.tables import ShopTables

PER_SCORER = ("scorer",)
PER_SCORER_AND_DAY = ("scorer", "scored_on")


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = ShopTables(spark, data_dir)
    return evaluation.label_scores(tables.risk_scores, tables.lines)


def score_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's confusion matrix, accuracy, precision, recall and F1."""
    confusion_df = evaluation.confusion_matrix(
        _load_labelled_scores(spark, data_dir), PER_SCORER
    )
    return evaluation.classification_metrics(confusion_df)


def score_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each scorer."""
    return evaluation.roc_auc(_load_labelled_scores(spark, data_dir), PER_SCORER)


def score_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer's full ROC curve, for choosing a campaign's risk threshold."""
    return evaluation.compute_roc_curve(
        _load_labelled_scores(spark, data_dir), PER_SCORER
    ).drop("points")


def score_roc_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each scorer's ROC curve to at most 50 points for plotting."""
    curve_df = evaluation.compute_roc_curve(
        _load_labelled_scores(spark, data_dir), PER_SCORER
    )
    return evaluation.downsample_roc_curve(curve_df, PER_SCORER)


def score_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and cumulative share of churners by risk decile, per scorer and scoring day."""
    return evaluation.decile_lift(
        _load_labelled_scores(spark, data_dir), PER_SCORER_AND_DAY
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scorer's predicted risk with the observed churn rate, by score band."""
    return evaluation.calibration(_load_labelled_scores(spark, data_dir), PER_SCORER)


def approx_score_auc_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scorer's ROC AUC per scoring day for low-cost drift monitoring."""
    return estimates.estimated_auc(
        _load_labelled_scores(spark, data_dir), PER_SCORER_AND_DAY
    )
