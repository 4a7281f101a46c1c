"""Churn job: train and evaluate the random forest, and add the results to the analysis report."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.jobs.analysis import load_inputs, collect_as_lists, publish_analysis
from tillsight.jobs.names import Inputs, Outputs
from tillsight.models.churn import fit_descriptive_model
from tillsight.models.forest import DEFAULT_FOREST, ForestSettings
from tillsight.operators import evaluation
from tillsight.operators.churn import churn_rate
from tillsight.operators.features import stage_baskets
from tillsight.operators.orders import snapshot_date_col
from tillsight.session import run_concurrently
from tillsight.sources.csv_files import read_rfm
from tillsight.sources.files import exists, read_json, write_json
from tillsight.sources.reports import METRIC_NAMES
from tillsight.sources.scratch import materialize

log = logging.getLogger(__name__)


class StaleAnalysisError(RuntimeError):
    """Raised when the saved analysis was not computed from the churn job's input order lines."""


def build_churn_report(
    predictions: DataFrame, eligible: DataFrame, importance: dict[str, float]
) -> dict:
    """Build the report's churn section from test set predictions and all labelled customers."""

    def collect_roc_curve() -> dict:
        points = evaluation.downsample_roc_curve(
            evaluation.compute_roc_curve(predictions)
        ).orderBy("position")
        return collect_as_lists(points, fpr=F.col("fpr"), tpr=F.col("tpr"))

    metrics_row, auc_row, curve, population = run_concurrently(
        predictions.sparkSession,
        lambda: evaluation.classification_metrics(
            evaluation.confusion_matrix(predictions)
        ).first(),
        lambda: evaluation.roc_auc(predictions).first(),
        collect_roc_curve,
        lambda: churn_rate(eligible).first(),
    )
    metrics = metrics_row.asDict() | auc_row.asDict()
    return {
        "metrics": {name: metrics[name] for name in METRIC_NAMES},
        "confusion_matrix": [
            [metrics_row.tn, metrics_row.fp],
            [metrics_row.fn, metrics_row.tp],
        ],
        "roc_curve": curve,
        "feature_importance": {
            "labels": list(importance),
            "values": list(importance.values()),
        },
        "churn_rate_overall": population.churn_rate,
        "n_eligible": population.n_eligible,
    }


def merge_report(report: dict, churn: dict) -> dict:
    """Return a copy of the report with only its churn section added or replaced."""
    return report | {"churn": churn}


def _require_same_snapshot(lines: DataFrame, rfm_path: str) -> None:
    """Raise if the report would mix sales and churn metrics from different snapshot dates."""
    saved_rfm = read_rfm(lines.sparkSession, rfm_path)
    if saved_rfm.filter(
        F.date_add("last_order", "recency") != snapshot_date_col(lines)
    ).count():
        raise StaleAnalysisError(
            f"{rfm_path} has another snapshot date; run the analysis again"
        )


def publish_churn(
    lines: DataFrame,
    accounts: DataFrame,
    outputs: Outputs | str,
    settings: ForestSettings = DEFAULT_FOREST,
    baskets: DataFrame | None = None,
) -> dict:
    """Publish the churn section as a standalone file and merge it into the analysis report."""
    spark = lines.sparkSession
    outputs = Outputs.of(outputs)
    report = read_json(spark, outputs.report)
    _require_same_snapshot(lines, outputs.rfm)

    model, eligible = fit_descriptive_model(lines, accounts, settings, baskets)
    scored = model.score(eligible.filter(F.col("split") == "test"))
    predictions = materialize(
        scored.select("churned", F.col("probability").alias("score"))
    )
    churn = build_churn_report(predictions, eligible, model.feature_importance())

    write_json(spark, churn, outputs.churn)
    write_json(spark, merge_report(report, churn), outputs.report)
    log.info("published the churn section in %s: %s", outputs.report, churn["metrics"])
    return churn


def publish_analysis_and_churn(
    lines: DataFrame,
    accounts: DataFrame,
    outputs: Outputs | str,
    settings: ForestSettings = DEFAULT_FOREST,
) -> dict:
    """Publish the analysis and then its churn section, reusing one rollup of the order lines."""
    baskets = stage_baskets(lines)
    publish_analysis(lines, accounts, outputs, baskets)
    return publish_churn(lines, accounts, outputs, settings, baskets)


def run_churn_model(
    spark: SparkSession,
    inputs: Inputs | str,
    outputs: Outputs | str,
    settings: ForestSettings = DEFAULT_FOREST,
    splittable: bool = False,
) -> dict:
    """Run the churn job on the CSV inputs. The sales analysis must have run on them first."""
    outputs = Outputs.of(outputs)
    if not exists(spark, outputs.report):
        raise FileNotFoundError(
            f"{outputs.report} is missing; run the sales analysis first"
        )
    return publish_churn(*load_inputs(spark, inputs, splittable), outputs, settings)
