"""Queries that ingest source files and apply incremental loads to stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.numbers import cast_decimals_to_double
from tillsight.jobs import incremental, ingest
from tillsight.jobs.ingest import CUSTOMER_FEED, ORDER_FEED
from tillsight.operators.feeds import audit_files
from tillsight.sources.scratch import make_scratch_path
from tillsight.sources.store import Store
from tillsight.sources.tables import ShopTables

# Split a backfill into this many runs so an interruption loses only part of the work.
CATCH_UP_RUNS = 3


def ingest_order_files(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest order files, quarantine rejected lines and return the typed, accepted rows."""
    files_df = ShopTables(spark, data_dir).order_files
    store = ingest.ingest_files(
        ORDER_FEED, files_df, store_dir or make_scratch_path(spark, "orders")
    )
    return cast_decimals_to_double(store.read(ORDER_FEED.accepted))


def ingest_customer_files(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest customer files, quarantine rejected lines and return the typed, accepted rows."""
    files_df = ShopTables(spark, data_dir).customer_files
    store_dir = store_dir or make_scratch_path(spark, "customers")
    return ingest.ingest_files(CUSTOMER_FEED, files_df, store_dir).read(
        CUSTOMER_FEED.accepted
    )


def order_file_quarantine(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return quarantined order lines with rejection reasons, to send back to the source shop."""
    files_df = ShopTables(spark, data_dir).order_files
    store = ingest.ingest_files(
        ORDER_FEED, files_df, store_dir or make_scratch_path(spark, "orders")
    )
    return store.read(ORDER_FEED.quarantine)


def order_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted lines and rejections by reason for each order file."""
    return audit_files(ShopTables(spark, data_dir).order_files, ORDER_FEED.schema)


def customer_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted lines and rejections by reason for each customer file."""
    return audit_files(ShopTables(spark, data_dir).customer_files, CUSTOMER_FEED.schema)


def customer_accounts_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert customer files into the accounts table; return each account with its change type."""
    tables = ShopTables(spark, data_dir)
    store_dir = store_dir or make_scratch_path(spark, "accounts")
    store = ingest.upsert_accounts(tables.customer_files, store_dir, tables.accounts)
    return ingest.classify_account_changes(tables.accounts, store.read(ingest.ACCOUNTS))


def incremental_order_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert unprocessed loads into the stored orders table and return the updated table."""
    store_dir = store_dir or make_scratch_path(spark, "order-table")
    lines_df = ShopTables(spark, data_dir).lines
    incremental.backfill_loads(
        lines_df, store_dir, incremental.fold_into_orders, CATCH_UP_RUNS
    )
    return cast_decimals_to_double(Store(spark, store_dir).read(incremental.ORDERS))


def monthly_revenue_restatement(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply new loads and return monthly revenue with restatements from late-arriving lines."""
    store_dir = store_dir or make_scratch_path(spark, "month-table")
    lines_df = ShopTables(spark, data_dir).lines
    incremental.backfill_loads(
        lines_df, store_dir, incremental.fold_into_months, CATCH_UP_RUNS
    )
    return cast_decimals_to_double(Store(spark, store_dir).read(incremental.MONTHS))
