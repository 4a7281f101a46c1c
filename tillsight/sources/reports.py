"""Read the dashboard's JSON report into DataFrames.

The report is a single document of parallel arrays, with one section per chart. The sales analysis
writes every section except ``churn``, which the churn job adds.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KPI_NAMES = ("total_revenue", "total_orders", "total_customers", "avg_order_value")
SERIES_SECTIONS = (
    "monthly_revenue",
    "monthly_orders",
    "category_revenue",
    "category_margin",
    "region_revenue",
)
SEGMENT_FIELDS = ("customers", "avg_monetary", "avg_frequency", "avg_recency")
METRIC_NAMES = ("accuracy", "precision", "recall", "f1", "roc_auc")

REPORT_SCHEMA = """
    kpis struct<
        total_revenue: double, total_orders: long, total_customers: long, avg_order_value: double>,
    monthly_revenue struct<labels: array<string>, values: array<double>>,
    monthly_orders struct<labels: array<string>, values: array<long>>,
    category_revenue struct<labels: array<string>, values: array<double>>,
    category_margin struct<labels: array<string>, values: array<double>>,
    region_revenue struct<labels: array<string>, values: array<double>>,
    rfm_segments struct<
        labels: array<string>, customers: array<long>, avg_monetary: array<double>,
        avg_frequency: array<double>, avg_recency: array<double>>,
    cohort_retention struct<
        cohorts: array<string>, months: array<int>, matrix: array<array<double>>>,
    churn struct<
        metrics: struct<
            accuracy: double, precision: double, recall: double, f1: double, roc_auc: double>,
        confusion_matrix: array<array<long>>,
        roc_curve: struct<fpr: array<double>, tpr: array<double>>,
        feature_importance: struct<labels: array<string>, values: array<double>>,
        churn_rate_overall: double,
        n_eligible: long>
"""


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the report as a single nested row."""
    return spark.read.schema(REPORT_SCHEMA).json(path, multiLine=True, mode="FAILFAST")


def _build_metric_struct(
    section: str,
    label: Column | str,
    field: Column | str,
    index: Column | int,
    value: Column,
) -> Column:
    return F.struct(
        F.lit(section).alias("section"),
        F.lit(label).alias("label"),
        F.lit(field).alias("field"),
        F.lit(index + 1).alias("position"),
        value.cast("double").alias("value"),
    )


def _extract_series_metrics(section: str, values_field: str, field: str) -> Column:
    return F.transform(
        F.col(section)["labels"],
        lambda label, index: _build_metric_struct(
            section, label, field, index, F.col(section)[values_field][index]
        ),
    )


def _extract_matrix_metrics(section: str) -> Column:
    def extract_cohort_metrics(cohort: Column, index: Column) -> Column:
        return F.zip_with(
            F.col(section)["months"],
            F.col(section)["matrix"][index],
            lambda age, value: _build_metric_struct(
                section, cohort, age.cast("string"), index, value
            ),
        )

    return F.flatten(F.transform(F.col(section)["cohorts"], extract_cohort_metrics))


def extract_sales_metrics(report: DataFrame) -> DataFrame:
    """Return one row per sales metric: section, label, field, position and value."""
    kpis = (
        _build_metric_struct("kpis", name, "value", index, F.col("kpis")[name])
        for index, name in enumerate(KPI_NAMES)
    )
    metrics = F.concat(
        F.array(*kpis),
        *(
            _extract_series_metrics(section, "values", "value")
            for section in SERIES_SECTIONS
        ),
        *(
            _extract_series_metrics("rfm_segments", field, field)
            for field in SEGMENT_FIELDS
        ),
        _extract_matrix_metrics("cohort_retention"),
    )
    return report.select(F.inline(metrics))


def extract_churn_metrics(report: DataFrame) -> DataFrame:
    """Return the churn population statistics, holdout counts and model metrics as one row."""
    matrix = F.col("churn.confusion_matrix")
    tn = matrix[0][0]
    fp = matrix[0][1]
    fn = matrix[1][0]
    tp = matrix[1][1]
    return report.select(
        "churn.n_eligible",
        "churn.churn_rate_overall",
        (tn + fp + fn + tp).alias("held_out"),
        (fn + tp).alias("held_out_churned"),
        tn.alias("tn"),
        fp.alias("fp"),
        fn.alias("fn"),
        tp.alias("tp"),
        "churn.metrics.*",
    )


def extract_population_metrics(report: DataFrame) -> DataFrame:
    """Return the churn model's population metrics in the :func:`extract_sales_metrics` schema."""
    names = enumerate(("n_eligible", "churn_rate_overall", "held_out"))
    metrics = (
        _build_metric_struct("churn", name, "value", index, F.col(name))
        for index, name in names
    )
    return extract_churn_metrics(report).select(F.inline(F.array(*metrics)))
