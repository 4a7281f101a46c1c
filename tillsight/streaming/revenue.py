"""Streaming daily revenue and sales KPIs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DecimalType

from tillsight.functions.money import margin
from tillsight.functions.nulls import all_not_null
from tillsight.functions.numbers import total
from tillsight.operators.sales import row_count, with_avg_order_value
from tillsight.schemas import DATE, DOUBLE, LONG, MONEY_TOTAL, TEXT, build_schema
from tillsight.sources.store import Table, Transaction
from tillsight.streaming.runner import build_store_writer

DAILY_REVENUE = Table(
    "daily_revenue",
    build_schema(
        order_date=DATE,
        region=TEXT,
        category=TEXT,
        line_count=LONG,
        revenue=MONEY_TOTAL,
        margin=DecimalType(38, 6),
    ),
    key=("order_date", "region", "category"),
)

KPIS = Table(
    "kpis",
    build_schema(
        total_revenue=MONEY_TOTAL,
        total_orders=LONG,
        total_customers=LONG,
        avg_order_value=DOUBLE,
        snapshot_date=DATE,
    ),
)
_SEEN_ORDERS = Table("seen_orders", build_schema(order_id=TEXT))


def build_daily_revenue_writer(lines: DataFrame, store_dir: str) -> DataStreamWriter:
    """Build a stream writer that maintains ``DAILY_REVENUE``.

    Late-arriving lines are attributed to their order date.
    """
    daily_revenue = (
        lines.filter(all_not_null("order_date"))
        .groupBy(*DAILY_REVENUE.key)
        .agg(
            F.count("*").alias("line_count"),
            total("revenue").alias("revenue"),
            total(margin()).alias("margin"),
        )
    )

    def apply_batch(store: Transaction, batch: DataFrame) -> None:
        store.upsert(DAILY_REVENUE, batch)

    return build_store_writer(daily_revenue, store_dir, apply_batch).outputMode(
        "update"
    )


def build_sales_kpis_writer(
    lines: DataFrame, accounts: DataFrame, store_dir: str
) -> DataStreamWriter:
    """Build a stream writer that maintains the single-row ``KPIS`` table.

    Each order is counted once, even if its lines span batches. Order IDs are deduplicated against
    a table rather than with ``dropDuplicates``, which would grow unbounded state in executor
    memory and shuffle all lines of a very large order to one task.
    """

    def apply_batch(store: Transaction, batch: DataFrame) -> None:
        new_orders = store.append_unseen(_SEEN_ORDERS, batch)
        batch_totals = batch.agg(
            total("revenue").alias("total_revenue"),
            F.date_add(F.max("order_date"), 1).alias("snapshot_date"),
        ).withColumn("total_orders", row_count(new_orders))
        totals = (
            store.read(KPIS)
            .unionByName(batch_totals, allowMissingColumns=True)
            .agg(
                F.sum("total_revenue").alias("total_revenue"),
                F.sum("total_orders").alias("total_orders"),
                F.max("snapshot_date").alias("snapshot_date"),
            )
            .withColumn("total_customers", row_count(accounts))
        )
        store.replace(KPIS, with_avg_order_value(totals))

    return build_store_writer(
        lines.select("order_id", "order_date", "revenue"), store_dir, apply_batch
    )
