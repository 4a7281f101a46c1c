"""Streaming per-customer totals and cohort buyer counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillsight.functions.months import month_start
from tillsight.jobs.incremental import ORDERS, upsert_orders, compute_order_deltas
from tillsight.operators.cohorts import (
    CELL_KEYS,
    COHORT_COUNTS_SCHEMA,
    cohort_index,
    orders_with_signup,
)
from tillsight.schemas import DATE, LONG, MONEY_TOTAL, TEXT, build_schema
from tillsight.sources.scratch import materialize
from tillsight.sources.store import Table, Transaction
from tillsight.streaming.runner import build_store_writer
from tillsight.streaming.totals import RunningTotals

CUSTOMER_TOTALS = Table(
    "customer_totals",
    build_schema(
        customer_id=TEXT, last_order=DATE, frequency=LONG, monetary=MONEY_TOTAL
    ),
    key=("customer_id",),
)

COHORT_BUYERS = Table("cohort_buyers", COHORT_COUNTS_SCHEMA, key=CELL_KEYS)
_PURCHASE_MONTHS = Table(
    "buying_months", build_schema(customer_id=TEXT, order_date=DATE)
)


def build_customer_totals_writer(lines: DataFrame, store_dir: str) -> DataStreamWriter:
    """Build a stream writer that maintains ``CUSTOMER_TOTALS``.

    Customers with no remaining orders are deleted from the table.
    """
    running_totals = RunningTotals(
        CUSTOMER_TOTALS,
        ORDERS,
        sums={"monetary": F.col("order_value")},
        maxima={"last_order": F.col("order_date")},
    )

    def apply_batch(store: Transaction, batch: DataFrame) -> None:
        order_deltas = compute_order_deltas(batch)
        old_orders = store.lookup(ORDERS, order_deltas)
        totals = running_totals.after(
            store, old_orders, upsert_orders(store, order_deltas)
        )
        store.upsert(
            CUSTOMER_TOTALS, totals.filter(F.col("frequency") > 0), stale=totals
        )

    projected_lines = lines.select(
        "order_id", "customer_id", "order_date", "region", "revenue", "loaded_at"
    )
    return build_store_writer(projected_lines, store_dir, apply_batch)


def build_cohort_buyers_writer(
    lines: DataFrame, accounts: DataFrame, store_dir: str
) -> DataStreamWriter:
    """Build a stream writer that maintains ``COHORT_BUYERS``.

    Each customer is counted once per month in which they make a purchase.
    """

    def apply_batch(store: Transaction, batch: DataFrame) -> None:
        new_purchase_months = store.append_unseen(_PURCHASE_MONTHS, batch)
        new_buyer_counts = (
            cohort_index(orders_with_signup(new_purchase_months, accounts))
            .groupBy(*CELL_KEYS)
            .agg(F.count("*").alias("active_customers"))
        )
        store.merge(
            COHORT_BUYERS, materialize(new_buyer_counts), {"active_customers": F.sum}
        )

    purchase_months = lines.select(
        "customer_id", month_start("order_date").alias("order_date")
    )
    return build_store_writer(purchase_months, store_dir, apply_batch)
