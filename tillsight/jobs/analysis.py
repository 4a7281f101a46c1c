"""Descriptive analysis job that builds the RFM file and report from order lines and customers."""

import logging
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.numbers import cast_decimals_to_double, round_half_even
from tillsight.jobs.names import Inputs, Outputs
from tillsight.operators import cohorts, rfm, sales
from tillsight.operators.orders import order_rollup, snapshot_date_col
from tillsight.session import run_concurrently
from tillsight.sources.csv_files import read_customers, read_transactions, write_csv
from tillsight.sources.files import write_json
from tillsight.sources.scratch import materialize, stage

log = logging.getLogger(__name__)


def load_inputs(
    spark: SparkSession, inputs: Inputs | str, splittable: bool = False
) -> list[DataFrame]:
    """Parse and stage the order lines and customers once, failing on any malformed value."""
    inputs = Inputs.of(inputs)
    lines = read_transactions(spark, inputs.order_lines, splittable)
    accounts = read_customers(spark, inputs.customers, splittable)
    return run_concurrently(spark, partial(stage, lines), partial(stage, accounts))


def collect_as_lists(sorted_df: DataFrame, **columns: Column) -> dict[str, list]:
    """Collect a small DataFrame into one list per expression, preserving row order."""
    rows = sorted_df.select(*columns.values()).collect()
    return {name: [row[index] for row in rows] for index, name in enumerate(columns)}


def _build_kpi_section(
    lines: DataFrame, orders: DataFrame, accounts: DataFrame
) -> dict:
    return cast_decimals_to_double(sales.kpis(lines, orders, accounts)).first().asDict()


def _build_trend_section(monthly: DataFrame, values: Column) -> dict:
    return collect_as_lists(
        monthly.orderBy("month_end"), labels=F.col("label"), values=values
    )


def _build_breakdown_section(lines: DataFrame, label: str, measure: str) -> dict:
    """Break down ``measure`` by ``label``, in descending order of ``measure``.

    Labels are free text with unbounded cardinality, so rows are fetched one partition at a time.
    """
    sorted_df = materialize(
        sales.revenue_by(lines, label).orderBy(F.desc(measure), label)
    )

    def iter_values(values: Column) -> Iterator:
        yield from (value for (value,) in sorted_df.select(values).toLocalIterator())

    return {
        "labels": iter_values(F.col(label)),
        "values": iter_values(round_half_even(measure)),
    }


def _build_segment_section(scored: DataFrame) -> dict:
    return collect_as_lists(
        rfm.segment_summary(scored).orderBy("position"),
        labels=F.col("segment"),
        customers=F.col("customers"),
        avg_monetary=round_half_even("avg_monetary"),
        avg_frequency=round_half_even("avg_frequency", 2),
        avg_recency=round_half_even("avg_recency", 1),
    )


def _build_cohort_section(orders: DataFrame, accounts: DataFrame) -> dict:
    retention = cohorts.cohort_retention(cohorts.cohort_counts(orders, accounts))
    heatmap_rows = cohorts.cohort_matrix(retention).collect()
    cells = {(cohort, age): value for cohort, age, value in heatmap_rows}
    labels = sorted({cohort for cohort, _ in cells})
    ages = sorted({age for _, age in cells})
    matrix = [[cells[cohort, age] for age in ages] for cohort in labels]
    return {"cohorts": labels, "months": ages, "matrix": matrix}


def build_analysis_report(
    lines: DataFrame, orders: DataFrame, accounts: DataFrame, scored: DataFrame
) -> dict:
    """Build all report sections except ``churn``, for serialisation by ``write_json``.

    Amounts outside ``kpis`` are rounded to whole rupees.
    """
    builders = {
        "kpis": partial(_build_kpi_section, lines, orders, accounts),
        "monthly_revenue": partial(
            _build_trend_section,
            sales.monthly_revenue(lines),
            round_half_even("revenue"),
        ),
        "monthly_orders": partial(
            _build_trend_section, sales.monthly_trend(lines, orders), F.col("orders")
        ),
        "category_revenue": partial(
            _build_breakdown_section, lines, "category", "revenue"
        ),
        "category_margin": partial(
            _build_breakdown_section, lines, "category", "margin"
        ),
        "region_revenue": partial(_build_breakdown_section, lines, "region", "revenue"),
        "rfm_segments": partial(_build_segment_section, scored),
        "cohort_retention": partial(_build_cohort_section, orders, accounts),
    }
    return dict(
        zip(
            builders,
            run_concurrently(lines.sparkSession, *builders.values()),
            strict=True,
        )
    )


def publish_analysis(
    lines: DataFrame,
    accounts: DataFrame,
    outputs: Outputs | str,
    baskets: DataFrame | None = None,
) -> dict:
    """Write the RFM file and report, overwriting existing outputs, and return the report's ``kpis``.

    ``lines`` is scanned once for pre-aggregation, and again for the order-level rollup unless
    staged ``baskets`` are provided.
    """
    spark = lines.sparkSession
    outputs = Outputs.of(outputs)
    rollup = order_rollup(lines).drop("order_id", "region")
    aggregated_lines, orders = run_concurrently(
        spark,
        partial(materialize, sales.preaggregate_lines(lines)),
        lambda: stage(rollup) if baskets is None else baskets,
    )
    scored = rfm.rfm_scores(orders, snapshot_date_col(aggregated_lines))
    report = build_analysis_report(aggregated_lines, orders, accounts, scored)
    write_csv(rfm.rfm_with_customer(scored, accounts), outputs.rfm)
    write_json(spark, report, outputs.report)
    log.info("published %s: %s", outputs.report, report["kpis"])
    return report["kpis"]


def run_sales_analysis(
    spark: SparkSession,
    inputs: Inputs | str,
    outputs: Outputs | str,
    splittable: bool = False,
) -> dict:
    """Analyse the CSV inputs and publish the results. Accepts directories or per-file paths."""
    return publish_analysis(*load_inputs(spark, inputs, splittable), outputs)
