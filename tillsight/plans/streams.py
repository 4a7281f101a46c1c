"""Streaming queries that process all available input and return the stored result.

Rerunning a query with the same ``store_dir`` processes only files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.numbers import cast_decimals_to_double
from tillsight.jobs import names
from tillsight.jobs.ingest import ORDER_FEED
from tillsight.models.churn import fit_descriptive_model
from tillsight.models.forest import ChurnModel
from tillsight.schemas import LOADED_LINES, FILE_LINES
from tillsight.sources.files import join_path
from tillsight.sources.scratch import make_scratch_path
from tillsight.sources.store import Store, Table
from tillsight.sources.tables import ShopTables, get_table_path
from tillsight.streaming import alerts, customers, ingest, revenue, scoring
from tillsight.streaming.runner import run_available_now, read_table_stream


def _read_order_lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(
        spark, get_table_path(data_dir, "order_lines"), LOADED_LINES
    )


def _read_store_table(spark: SparkSession, store_dir: str, table: Table) -> DataFrame:
    return cast_decimals_to_double(Store(spark, store_dir).read(table))


def stream_order_file_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest the available order files exactly once and return the typed order lines."""
    store_dir = store_dir or make_scratch_path(spark, "live-orders")
    # Read in a single micro-batch, since one CSV file's lines may span several Parquet files.
    path = get_table_path(data_dir, "order_file_lines")
    file_lines = read_table_stream(spark, path, FILE_LINES, in_batches=False)
    run_available_now(
        ingest.build_line_ingest_writer(ORDER_FEED, file_lines, store_dir)
    )
    return _read_store_table(spark, store_dir, ORDER_FEED.accepted)


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return daily revenue and margin by region and category, including late-arriving lines."""
    store_dir = store_dir or make_scratch_path(spark, "live-revenue")
    run_available_now(
        revenue.build_daily_revenue_writer(
            _read_order_lines_stream(spark, data_dir), store_dir
        )
    )
    return _read_store_table(spark, store_dir, revenue.DAILY_REVENUE)


def stream_sales_kpis(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the latest published values of the four sales KPIs and the snapshot date."""
    store_dir = store_dir or make_scratch_path(spark, "live-kpis")
    accounts = ShopTables(spark, data_dir).accounts
    run_available_now(
        revenue.build_sales_kpis_writer(
            _read_order_lines_stream(spark, data_dir), accounts, store_dir
        )
    )
    return _read_store_table(spark, store_dir, revenue.KPIS)


def stream_customer_totals(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each customer's last order date, order count and total spend for RFM scoring."""
    store_dir = store_dir or make_scratch_path(spark, "live-customers")
    run_available_now(
        customers.build_customer_totals_writer(
            _read_order_lines_stream(spark, data_dir), store_dir
        )
    )
    return _read_store_table(spark, store_dir, customers.CUSTOMER_TOTALS)


def stream_cohort_buyers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the exact buyer counts used to compute cohort retention."""
    store_dir = store_dir or make_scratch_path(spark, "live-cohorts")
    accounts = ShopTables(spark, data_dir).accounts
    run_available_now(
        customers.build_cohort_buyers_writer(
            _read_order_lines_stream(spark, data_dir), accounts, store_dir
        )
    )
    return _read_store_table(spark, store_dir, customers.COHORT_BUYERS)


def stream_lapse_alerts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return one alert per purchase gap over 90 days, with the customer's return date, if any."""
    store_dir = store_dir or make_scratch_path(spark, "live-alerts")
    run_available_now(
        alerts.build_lapse_alerts_writer(
            _read_order_lines_stream(spark, data_dir), store_dir
        )
    )
    return _read_store_table(spark, store_dir, alerts.LAPSE_ALERTS)


def stream_churn_scoring(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return churn probabilities for eligible customers, fitting a model if the store has none."""
    store_dir = store_dir or make_scratch_path(spark, "live-scores")
    shop = ShopTables(spark, data_dir)
    model_dir = join_path(store_dir, names.MODEL)
    if not ChurnModel.is_saved(spark, model_dir):
        model, _ = fit_descriptive_model(shop.lines, shop.accounts)
        model.save(model_dir)
    lines = _read_order_lines_stream(spark, data_dir)
    run_available_now(
        scoring.keep_churn_scores(lines, shop.accounts, model_dir, store_dir)
    )
    return _read_store_table(spark, store_dir, scoring.CHURN_SCORES)
