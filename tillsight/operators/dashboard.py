"""Add display text and colour values to results for the dashboard."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.display import count_text, percent_text, rate_text, rupee_text
from tillsight.functions.numbers import round_half_even
from tillsight.operators.ranking import rank_labels

NO_DATA = "–"

# Minimum opacity of a heat map cell, and the additional opacity at 100% retention.
FAINTEST, INTENSITY_RANGE = 0.15, 0.65


def add_display_columns(
    df: DataFrame, amounts: Mapping[str, str], counts: Mapping[str, str]
) -> DataFrame:
    """Add formatted text columns. Both mappings map a new column name to its source measure."""
    display_columns = {
        name: rupee_text(F.col(measure)) for name, measure in amounts.items()
    }
    display_columns |= {
        name: count_text(F.col(measure)) for name, measure in counts.items()
    }
    return df.withColumns(display_columns)


def kpi_tiles(kpis: DataFrame) -> DataFrame:
    """Return the four headline KPIs, followed by their formatted text columns."""
    formatted = add_display_columns(
        kpis,
        amounts={"revenue_text": "total_revenue", "avg_order_text": "avg_order_value"},
        counts={"orders_text": "total_orders", "customers_text": "total_customers"},
    )
    return formatted.select(
        *kpis.columns, "revenue_text", "orders_text", "customers_text", "avg_order_text"
    )


def retention_text(retention: Column) -> Column:
    """Format retention as a whole percentage, or ``NO_DATA`` if it is 0 or null."""
    return F.when(retention != 0, percent_text(retention)).otherwise(NO_DATA)


def retention_intensity(retention: Column) -> Column:
    """Return a heat map cell's opacity, or null if retention is 0 or null."""
    return F.when(
        retention != 0, FAINTEST + INTENSITY_RANGE * F.least(retention, F.lit(1.0))
    )


def retention_cells(matrix: DataFrame) -> DataFrame:
    """Add each heat map cell's ``display`` text and ``intensity``."""
    retention = F.col("retention")
    return matrix.withColumns(
        {
            "display": retention_text(retention),
            "intensity": retention_intensity(retention),
        }
    )


def headline_metrics(
    categories: DataFrame, regions: DataFrame, churn: DataFrame, auc: DataFrame
) -> DataFrame:
    """Build the ticker rows: revenue by category and by region, churn rate and best ROC AUC."""
    revenue = F.col("revenue")
    churn_rate = F.col("churn_rate")
    best_auc = F.max("roc_auc")

    def build_metric_columns(
        label: Column, value: Column, display: Column
    ) -> list[Column]:
        return [label.alias("label"), value.alias("value"), display.alias("display")]

    rupees = round_half_even(revenue)
    sections = [
        categories.select(
            revenue,
            *build_metric_columns(F.col("category"), rupees, rupee_text(rupees))
        ),
        regions.select(
            revenue, *build_metric_columns(F.col("region"), rupees, rupee_text(rupees))
        ),
        churn.select(
            build_metric_columns(
                F.lit("CHURN RISK"), churn_rate, percent_text(churn_rate, 1)
            )
        ),
        auc.select(
            build_metric_columns(F.lit("MODEL ROC-AUC"), best_auc, rate_text(best_auc))
        ),
    ]
    metrics = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            section.withColumn("section", F.lit(index))
            for index, section in enumerate(sections)
        ),
    )
    ranked = rank_labels(metrics, position=["section", -revenue, "label"])
    return ranked.select("position", "label", "value", "display")
