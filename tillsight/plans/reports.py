"""Queries that run a publishing job end to end and return its output."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.numbers import cast_decimals_to_double
from tillsight.jobs import analysis, names, prepare, refresh
from tillsight.jobs.churn import publish_analysis_and_churn
from tillsight.operators.churn import churn_rate, churn_status
from tillsight.operators.dashboard import headline_metrics
from tillsight.operators.evaluation import roc_auc, label_scores
from tillsight.operators.sales import revenue_by
from tillsight.sources.csv_files import read_transactions
from tillsight.sources.files import join_path
from tillsight.sources.reports import (
    extract_sales_metrics,
    extract_churn_metrics,
    read_report,
)
from tillsight.sources.scratch import make_scratch_path
from tillsight.sources.tables import ShopTables


def prepare_order_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Price checkout lines, export them with the customers and return the exported lines."""
    output_dir = output_dir or make_scratch_path(spark, "prepared")
    prepare.run_preparation(spark, data_dir, output_dir)
    return cast_decimals_to_double(
        read_transactions(spark, join_path(output_dir, names.ORDER_LINES_CSV))
    )


def order_lines_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export order lines to CSV, sorted by date, and read them back."""
    lines_df = ShopTables(spark, data_dir).lines
    output_dir = output_dir or make_scratch_path(spark, "export")
    return cast_decimals_to_double(prepare.export_order_lines(lines_df, output_dir))


def customers_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export customer accounts to CSV and read them back."""
    accounts_df = ShopTables(spark, data_dir).accounts
    return prepare.export_customers(
        accounts_df, output_dir or make_scratch_path(spark, "export")
    )


def sales_analysis_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the tables to CSV, analyse the export and return all report metrics."""
    output_dir = output_dir or make_scratch_path(spark, "analysis")
    tables = ShopTables(spark, data_dir)
    prepare.export_inputs(tables.lines, tables.accounts, output_dir, by_date=False)
    analysis.run_sales_analysis(spark, output_dir, output_dir)
    return extract_sales_metrics(
        read_report(spark, join_path(output_dir, names.REPORT_JSON))
    )


def churn_model_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the tables to CSV, run the analysis and churn model, and return holdout metrics."""
    output_dir = output_dir or make_scratch_path(spark, "churn")
    tables = ShopTables(spark, data_dir)
    prepare.export_inputs(tables.lines, tables.accounts, output_dir, by_date=False)
    publish_analysis_and_churn(*analysis.load_inputs(spark, output_dir), output_dir)
    return extract_churn_metrics(
        read_report(spark, join_path(output_dir, names.REPORT_JSON))
    )


def full_refresh_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a full refresh from the raw source files and return the published headline metrics."""
    output_dir = output_dir or make_scratch_path(spark, "refresh")
    tables = ShopTables(spark, data_dir)
    refresh.run_full_refresh(tables.order_files, tables.customer_files, output_dir)
    return refresh.refresh_summary(spark, output_dir)


def dashboard_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard metrics: revenue by category and region, churn rate and best ROC AUC."""
    tables = ShopTables(spark, data_dir)
    return headline_metrics(
        revenue_by(tables.lines, "category"),
        revenue_by(tables.lines, "region"),
        churn_rate(churn_status(tables.lines, tables.accounts)),
        roc_auc(label_scores(tables.risk_scores, tables.lines), ["scorer"]),
    )
