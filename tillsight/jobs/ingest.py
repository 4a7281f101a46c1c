"""Ingest the shops' CSV files into typed tables and upsert customers into the account table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.operators.feeds import ACCEPTED, validate_files
from tillsight.schemas import (
    CUSTOMERS,
    FILE_LINES,
    LONG,
    ORDER_LINES,
    TEXT,
    build_schema,
)
from tillsight.sources.store import Store, Table, Transaction, transaction


@dataclass(frozen=True)
class Feed:
    """A source file feed and its target tables."""

    name: str
    schema: StructType

    @property
    def accepted(self) -> Table:
        """Table of parsed lines, each with its source file name and line number."""
        lineage_schema = build_schema(file_name=TEXT, line_no=LONG)
        return Table(f"{self.name}_lines", build_schema(*lineage_schema, *self.schema))

    @property
    def quarantine(self) -> Table:
        """Table of rejected lines, with their raw text and rejection reason."""
        return Table(f"{self.name}_quarantine", build_schema(*FILE_LINES, reason=TEXT))

    @property
    def files(self) -> Table:
        """Table of the file names already loaded."""
        return Table(f"{self.name}_files", build_schema(file_name=TEXT))


ORDER_FEED = Feed("order", ORDER_LINES)
CUSTOMER_FEED = Feed("customer", CUSTOMERS)

# file_name and line_no identify an account's source line; null if it did not come from a file.
ACCOUNTS = Table("accounts", CUSTOMER_FEED.accepted.schema, key=("customer_id",))


def load_files(store: Transaction, feed: Feed, file_lines: DataFrame) -> DataFrame:
    """Validate files not yet loaded, accept or quarantine each line, and return the accepted lines.

    Files are identified by name, so each file must be delivered complete.
    """
    new_lines = file_lines.join(store.read(feed.files), "file_name", "anti")
    is_rejected = F.col("verdict") != ACCEPTED
    validated = validate_files(new_lines, feed.schema).withColumns(
        {
            "line_text": F.when(is_rejected, F.col("line_text")),
            "reason": F.when(is_rejected, F.col("verdict")),
        }
    )
    target_table = F.when(F.col("reason").isNull(), feed.accepted.name).otherwise(
        feed.quarantine.name
    )
    accepted, quarantined = store.append_routed(
        [feed.accepted, feed.quarantine], validated.drop("verdict"), target_table
    )
    loaded_files = accepted.select("file_name").union(quarantined.select("file_name"))
    store.append(feed.files, loaded_files.distinct())
    return accepted


def ingest_files(feed: Feed, file_lines: DataFrame, store_dir: str) -> Store:
    """Load delivered files into the store in ``store_dir``."""
    with transaction(file_lines.sparkSession, store_dir) as store:
        load_files(store, feed, file_lines)
    return store


def _latest_value(column: str) -> Column:
    return F.max_by(column, F.struct("file_name", "line_no"))


def upsert_accounts(
    file_lines: DataFrame, store_dir: str, initial_accounts: DataFrame | None = None
) -> Store:
    """Load customer files and upsert them into the account table.

    Each customer's latest record, by file name and then line number, supplies all values including
    nulls, so the result does not depend on file arrival order. A new store is seeded with
    ``initial_accounts``.
    """
    with transaction(file_lines.sparkSession, store_dir) as store:
        updates = load_files(store, CUSTOMER_FEED, file_lines)
        if initial_accounts is not None and not store.progress.get("initialised"):
            updates = updates.unionByName(initial_accounts, allowMissingColumns=True)
            store.progress["initialised"] = True
        value_cols = [
            name for name in ACCOUNTS.schema.names if name not in ACCOUNTS.key
        ]
        store.merge(ACCOUNTS, updates, dict.fromkeys(value_cols, _latest_value))
    return store


def classify_account_changes(
    previous_df: DataFrame, current_df: DataFrame
) -> DataFrame:
    """Label each current account as inserted, updated or unchanged relative to ``previous_df``."""
    record = F.struct(*CUSTOMERS.names)
    change_type = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") == record, "unchanged")
        .otherwise("updated")
    )
    previous_records = previous_df.select("customer_id", record.alias("before"))
    return current_df.join(previous_records, "customer_id", "left").select(
        *CUSTOMERS.names,
        F.col("file_name").alias("source_file"),
        change_type.alias("outcome"),
    )
