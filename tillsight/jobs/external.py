"""Run the analysis and the churn model on a single external CSV file of order lines."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillsight.jobs.churn import publish_analysis_and_churn
from tillsight.jobs.names import Outputs
from tillsight.models.forest import DEFAULT_FOREST, ForestSettings
from tillsight.operators.conform import (
    accounts_from_lines,
    conform_transactions,
    parse_fields,
)
from tillsight.schemas import TEXT, build_schema
from tillsight.sources.csv_files import read_csv
from tillsight.sources.reports import (
    extract_sales_metrics,
    extract_population_metrics,
    read_report,
)
from tillsight.sources.scratch import stage


@dataclass(frozen=True)
class CsvLayout:
    """Column mapping and parsing options for an external CSV file of order lines.

    ``columns`` maps each field that :func:`conform_transactions` takes to its CSV header, and
    ``date_format`` is a Spark date pattern. With ``numeric_ids``, order and customer IDs must be
    integers and are sorted numerically. For ``splittable`` see :func:`read_csv`.
    """

    columns: Mapping[str, str]
    date_format: str = "yyyy-MM-dd"
    numeric_ids: bool = True
    splittable: bool = False


def read_external_lines(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Eagerly parse the file into order lines. Raises on a missing column or malformed value."""
    string_schema = build_schema(**dict.fromkeys(layout.columns.values(), TEXT))
    raw_df = read_csv(spark, path, string_schema, layout.splittable)
    parsed_df = stage(
        parse_fields(raw_df, layout.columns, layout.date_format, layout.numeric_ids)
    )
    return conform_transactions(parsed_df, {field: field for field in layout.columns})


def run_external_csv(
    spark: SparkSession,
    path: str,
    layout: CsvLayout,
    outputs: Outputs | str,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Publish the RFM file, churn section and merged report, and return the report's metrics."""
    lines = read_external_lines(spark, path, layout)
    accounts = stage(accounts_from_lines(lines))
    publish_analysis_and_churn(lines, accounts, outputs, settings)
    report = read_report(spark, Outputs.of(outputs).report)
    return extract_sales_metrics(report).unionByName(extract_population_metrics(report))
