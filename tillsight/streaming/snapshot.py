"""Track a stream's snapshot date: the day after the latest order date received."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.orders import snapshot_date_df
from tillsight.sources.store import Transaction


def advance_snapshot(
    store: Transaction, lines: DataFrame
) -> tuple[int | None, int | None]:
    """Advance the store's snapshot past ``lines``; return its previous and current epoch day."""
    previous_day = store.progress.get("snapshot_day")
    (batch_day,) = snapshot_date_df(lines).select(F.unix_date("snapshot_date")).first()
    current_day = max(
        (day for day in (previous_day, batch_day) if day is not None), default=None
    )
    store.progress["snapshot_day"] = current_day
    return previous_day, current_day
