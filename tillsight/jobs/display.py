"""Format dashboard metrics using only the published report."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.display import count_text, percent_text, rate_text, rupee_text
from tillsight.operators.dashboard import retention_intensity, retention_text
from tillsight.operators.rfm import value_index
from tillsight.schemas import SchemaError
from tillsight.sources.files import exists
from tillsight.sources.reports import read_report

METRIC_LABELS = {
    "accuracy": "Accuracy",
    "precision": "Precision",
    "recall": "Recall",
    "f1": "F1 Score",
    "roc_auc": "ROC-AUC",
}
_KPI_FORMATTERS = {
    "total_revenue": rupee_text,
    "total_orders": count_text,
    "total_customers": count_text,
    "avg_order_value": rupee_text,
}

Formatter = Callable[[Column], Column]


def _metric_struct(
    label: Column | str,
    value: Column,
    formatter: Formatter,
    scale: Formatter | None = None,
) -> Column:
    return F.struct(
        F.lit(label).alias("label"),
        value.cast("double").alias("value"),
        F.when(value.isNotNull(), formatter(value)).alias("display"),
        (scale(value) if scale else F.lit(None)).cast("double").alias("scale"),
    )


def _format_amounts(
    section: str, value_field: str = "values", scale: Formatter | None = None
) -> Column:
    return F.zip_with(
        F.col(section)["labels"],
        F.col(section)[value_field],
        lambda label, value: _metric_struct(label, value, rupee_text, scale),
    )


def _build_heatmap() -> Column:
    def build_row(cohort: Column, rates: Column) -> Column:
        def build_cell(age: Column, rate: Column) -> Column:
            label = F.format_string("%s M%d", cohort, age)
            return _metric_struct(label, rate, retention_text, retention_intensity)

        return F.zip_with("cohort_retention.months", rates, build_cell)

    return F.flatten(
        F.zip_with("cohort_retention.cohorts", "cohort_retention.matrix", build_row)
    )


def _build_panels() -> Mapping[str, Column]:
    metrics = F.col("churn.metrics")
    confusion = F.flatten("churn.confusion_matrix")
    max_monetary = F.array_max("rfm_segments.avg_monetary")
    model_metrics = F.array(
        _metric_struct(
            "CHURN RISK",
            F.col("churn.churn_rate_overall"),
            lambda x: percent_text(x, 1),
        ),
        _metric_struct("MODEL ROC-AUC", metrics["roc_auc"], rate_text),
    )
    outcomes = enumerate(("tn", "fp", "fn", "tp"))
    return {
        "kpi": F.array(
            *(
                _metric_struct(name, F.col("kpis")[name], fmt)
                for name, fmt in _KPI_FORMATTERS.items()
            )
        ),
        "ticker": F.concat(
            _format_amounts("category_revenue"),
            _format_amounts("region_revenue"),
            model_metrics,
        ),
        "segment": _format_amounts(
            "rfm_segments", "avg_monetary", lambda x: value_index(x, max_monetary)
        ),
        "cohort": _build_heatmap(),
        "metric": F.array(
            *(
                _metric_struct(label, metrics[name], rate_text)
                for name, label in METRIC_LABELS.items()
            )
        ),
        "confusion": F.array(
            *(_metric_struct(label, confusion[i], rate_text) for i, label in outcomes)
        ),
    }


def display_report(spark: SparkSession, report_path: str) -> DataFrame:
    """Return one row per dashboard metric: panel, position, label, value, display and scale.

    ``scale`` sets the bar length or heatmap intensity. Raises if the report is missing or lacks
    a section, as it does before the churn job has run.
    """
    if not exists(spark, report_path):
        raise FileNotFoundError(
            f"{report_path} is missing; run the analysis and the churn job"
        )
    report = read_report(spark, report_path)
    null_flags = report.select(
        *(F.col(name).isNull().alias(name) for name in report.columns)
    ).first()
    if missing := [
        name for name in report.columns if null_flags is None or null_flags[name]
    ]:
        raise SchemaError(f"{report_path} lacks section(s): {', '.join(missing)}")
    panels = (
        F.struct(F.lit(name).alias("panel"), metrics.alias("figures"))
        for name, metrics in _build_panels().items()
    )
    return (
        report.select(F.inline(F.array(*panels)))
        .select("panel", F.posexplode("figures"))
        .select("panel", (F.col("pos") + 1).alias("position"), "col.*")
    )
