"""Streaming alerts for lapsed customers.

Alerts use event time (the order dates received), never processing time. An alert is raised when
event time passes a customer's inactivity deadline, closed when they buy again, and retracted or
corrected when a late-arriving line shows a purchase in between.

Individual purchase dates are not stored. A customer's first and last purchase dates and closed
alerts define their *active intervals*, and another purchase within an interval has no effect.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillsight.functions.months import date_of_day
from tillsight.functions.nulls import all_not_null
from tillsight.operators.churn import INACTIVE_DAYS
from tillsight.operators.purchase_gaps import with_next_purchase
from tillsight.schemas import DATE, TEXT, build_schema
from tillsight.sources.scratch import stage
from tillsight.sources.store import Table, Transaction
from tillsight.streaming.runner import build_store_writer
from tillsight.streaming.snapshot import advance_snapshot

LAPSE_ALERTS = Table(
    "lapse_alerts",
    build_schema(customer_id=TEXT, last_order=DATE, lapsed_on=DATE, returned_on=DATE),
    key=("customer_id",),
)
_BUYERS = Table(
    "buyers",
    build_schema(customer_id=TEXT, first_day=DATE, last_day=DATE),
    key=("customer_id",),
)


def _get_interval_boundaries(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Return boundary dates with a ``step`` of 1 at each interval start and -1 at each end."""
    starts = df.select("customer_id", start_col, F.lit(1))
    ends = df.select("customer_id", end_col, F.lit(-1))
    return starts.union(ends).toDF("customer_id", "order_date", "step")


def _find_lapses(
    purchase_days: DataFrame, snapshot_day: int, inactive_days: int
) -> DataFrame:
    """Return an alert for each purchase followed by more than ``inactive_days`` of inactivity.

    Gaps within an active interval are ignored. The final gap is measured up to ``snapshot_day``.
    """
    in_interval = (
        F.sum("step").over(Window.partitionBy("customer_id").orderBy("order_date")) > 0
    )
    gap_days = F.coalesce(
        "gap_days", F.datediff(date_of_day(snapshot_day), "order_date")
    )
    return (
        with_next_purchase(purchase_days.withColumn("in_spell", in_interval))
        .filter(~F.col("in_spell") & (gap_days > inactive_days))
        .select(
            "customer_id",
            F.col("order_date").alias("last_order"),
            F.date_add("order_date", inactive_days + 1).alias("lapsed_on"),
            F.col("next_purchase").alias("returned_on"),
        )
    )


def build_lapse_alerts_writer(
    lines: DataFrame, store_dir: str, inactive_days: int = INACTIVE_DAYS
) -> DataStreamWriter:
    """Build a stream writer that maintains ``LAPSE_ALERTS``.

    A batch can only change alerts for customers who have a purchase in it, or whose inactivity
    deadline the snapshot date has just passed.
    """

    def apply_batch(store: Transaction, batch: DataFrame) -> None:
        deduplicated = stage(batch.distinct())
        previous_day, current_day = advance_snapshot(store, deduplicated)
        if current_day is None:
            return
        purchases = deduplicated.filter(all_not_null(*deduplicated.columns))
        if previous_day not in (None, current_day):
            last_day_range = date_of_day(previous_day - inactive_days), date_of_day(
                current_day - inactive_days - 1
            )
            lapse_candidates = store.read(_BUYERS).filter(
                F.col("last_day").between(*last_day_range)
            )
            purchases = stage(
                purchases.union(lapse_candidates.select("customer_id", "last_day"))
            )
        closed_alerts = store.lookup(LAPSE_ALERTS, purchases).filter(
            all_not_null("returned_on")
        )
        purchase_days = stage(
            purchases.withColumn("step", F.lit(0))
            .union(
                _get_interval_boundaries(
                    store.lookup(_BUYERS, purchases), "first_day", "last_day"
                )
            )
            .union(_get_interval_boundaries(closed_alerts, "returned_on", "last_order"))
            .groupBy("customer_id", "order_date")
            .agg(F.sum("step").alias("step"))
        )
        date_ranges = purchase_days.groupBy("customer_id").agg(
            F.min("order_date").alias("first_day"),
            F.max("order_date").alias("last_day"),
        )
        affected_customers = store.upsert(_BUYERS, date_ranges)
        store.upsert(
            LAPSE_ALERTS,
            _find_lapses(purchase_days, current_day, inactive_days),
            stale=affected_customers,
        )

    return build_store_writer(
        lines.select("customer_id", "order_date"), store_dir, apply_batch
    )
