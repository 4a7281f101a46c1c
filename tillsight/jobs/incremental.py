"""Incrementally update stored orders and monthly revenue from new loads.

Each run processes the loads after the previous run's watermark. The load at the watermark may have
been incomplete, so the store saves its processed lines and the next run applies the rest.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillsight.functions.nulls import all_not_null
from tillsight.functions.numbers import total
from tillsight.operators.orders import order_rollup
from tillsight.schemas import (
    LOADED_LINES,
    DATE,
    LONG,
    MONEY_TOTAL,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from tillsight.sources.scratch import materialize, stage
from tillsight.sources.store import Table, Transaction, transaction
from tillsight.sources.tables import get_file_modification_time

ORDERS = Table(
    "orders",
    build_schema(
        order_id=TEXT,
        customer_id=TEXT,
        order_date=DATE,
        region=TEXT,
        order_value=MONEY_TOTAL,
        line_count=LONG,
        last_loaded_on=DATE,
    ),
    key=("order_id",),
)

MONTHS = Table(
    "months",
    build_schema(
        month_end=DATE,
        revenue_at_close=MONEY_TOTAL,
        late_lines=LONG,
        late_revenue=MONEY_TOTAL,
        revenue=MONEY_TOTAL,
        last_restated_on=DATE,
    ),
    key=("month_end",),
)

_LATEST_LOAD = Table("newest_load", LOADED_LINES)

# Grace period, in days, between month end and the accounting close.
DAYS_TO_CLOSE = 1

MergeFn = Callable[[Transaction, DataFrame], DataFrame]


class BackdatedLoadError(RuntimeError):
    """Raised when new lines appear in a load older than the latest applied load."""


def compute_order_deltas(lines: DataFrame) -> DataFrame:
    """Eagerly aggregate the lines into per-order deltas, reading the input once."""
    loaded_on = F.max("loaded_at").cast("date").alias("last_loaded_on")
    return stage(order_rollup(lines, F.count("*").alias("line_count"), loaded_on))


def upsert_orders(store: Transaction, deltas: DataFrame) -> DataFrame:
    """Upsert the output of :func:`compute_order_deltas` and return the affected orders."""
    merge_rules = {
        "customer_id": F.min,
        "order_date": F.min,
        "region": F.min,
        "order_value": total,
        "line_count": F.sum,
        "last_loaded_on": F.max,
    }
    return store.merge(ORDERS, deltas, merge_rules)


def fold_into_orders(store: Transaction, lines: DataFrame) -> DataFrame:
    """Aggregate the lines by order, upsert the results and return the affected orders."""
    return upsert_orders(store, compute_order_deltas(lines))


def fold_into_months(store: Transaction, lines: DataFrame) -> DataFrame:
    """Merge revenue by order month, tracking late lines separately; return the affected months."""
    month_end = F.last_day("order_date")
    loaded_on = F.col("loaded_at").cast("date")
    is_late = F.datediff(loaded_on, month_end) > DAYS_TO_CLOSE
    deltas = (
        lines.filter(all_not_null("order_date"))
        .groupBy(month_end.alias("month_end"))
        .agg(
            F.sum(F.when(~is_late, F.col("revenue"))).alias("revenue_at_close"),
            F.count_if(is_late).alias("late_lines"),
            F.sum(F.when(is_late, F.col("revenue"))).alias("late_revenue"),
            F.sum("revenue").alias("revenue"),
            F.max(F.when(is_late, loaded_on)).alias("last_restated_on"),
        )
    )
    merge_rules = dict.fromkeys(
        ("revenue_at_close", "late_lines", "late_revenue", "revenue"), total
    )
    return store.merge(
        MONTHS, materialize(deltas), merge_rules | {"last_restated_on": F.max}
    )


def _timestamp_literal(timestamp: datetime | str | None) -> Column:
    return F.lit(timestamp and str(timestamp)).cast(TIMESTAMP)


def _collect_load_stats(lines: DataFrame, watermark: Column, file_mtime: Column) -> Row:
    """Count the lines before, at and after ``watermark`` in one scan of ``loaded_at``.

    Also returns the range of file modification times for loads at or after the watermark.
    ``newest`` holds the latest load's timestamp, line count and modification time range.
    """
    loaded_at = F.col("loaded_at")
    load = F.col("load")
    size = F.col("size")
    is_recent = watermark.isNull() | (loaded_at >= watermark)
    loads = lines.groupBy(F.when(is_recent, loaded_at).alias("load")).agg(
        F.count("*").alias("size"),
        F.min(F.when(is_recent, file_mtime)).alias("first_file"),
        F.max(F.when(is_recent, file_mtime)).alias("last_file"),
    )
    return loads.agg(
        total(size).alias("lines"),
        total(F.when(load.isNull(), size)).alias("older"),
        total(F.when(load.isNull() | (load == watermark), size)).alias("known"),
        F.min("first_file").alias("first_file"),
        F.max("last_file").alias("last_file"),
        F.max(F.struct(*loads.columns)).alias("newest"),
    ).first()


def apply_loads(
    lines: DataFrame, store_dir: str, merge_fn: MergeFn, cutoff: datetime
) -> None:
    """Merge unprocessed lines loaded at or before ``cutoff`` into the store.

    Each ``merge_fn`` needs its own store. Lines added to a load after a later one was applied are
    indistinguishable from processed lines, so they raise :class:`BackdatedLoadError` instead of
    being silently dropped.
    """
    loaded_at = F.col("loaded_at")
    file_mtime = get_file_modification_time(lines)
    with transaction(lines.sparkSession, store_dir) as store:
        watermark = store.progress.get("loaded_through")
        if watermark and cutoff < datetime.fromisoformat(watermark):
            return
        eligible_lines = lines.filter(loaded_at <= _timestamp_literal(cutoff))
        stats = _collect_load_stats(
            eligible_lines, _timestamp_literal(watermark), file_mtime
        )
        older_count = store.progress.get("older_lines", stats.older)
        applied_count = store.progress.get("applied_lines", stats.known)
        if stats.older > older_count:
            raise BackdatedLoadError(
                f"loads before {watermark} have grown; fill a new store"
            )
        has_late_arrivals = stats.known - stats.older > applied_count - older_count
        if stats.lines == stats.known and not has_late_arrivals:
            return

        recent_lines = eligible_lines.filter(
            file_mtime.between(stats.first_file, stats.last_file)
        )
        new_lines = (
            recent_lines.filter(loaded_at > _timestamp_literal(watermark))
            if watermark
            else recent_lines
        )
        if has_late_arrivals:
            watermark_lines = recent_lines.filter(
                loaded_at == _timestamp_literal(watermark)
            )
            new_lines = new_lines.union(
                watermark_lines.exceptAll(store.read(_LATEST_LOAD))
            )
        merge_fn(store, new_lines)
        latest = stats.newest
        in_latest_files = file_mtime.between(latest.first_file, latest.last_file)
        store.replace(
            _LATEST_LOAD,
            eligible_lines.filter(
                in_latest_files & (loaded_at == _timestamp_literal(latest.load))
            ),
        )
        store.progress.update(
            loaded_through=latest.load.isoformat(),
            applied_lines=stats.lines,
            older_lines=stats.lines - latest.size,
        )


def backfill_loads(
    lines: DataFrame, store_dir: str, merge_fn: MergeFn, num_runs: int = 1
) -> None:
    """Backfill all loaded lines in ``num_runs`` equal time intervals, committing each in turn."""
    start, end = lines.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if end is None:
        return
    for remaining_runs in reversed(range(num_runs)):
        apply_loads(
            lines, store_dir, merge_fn, end - (end - start) / num_runs * remaining_runs
        )
