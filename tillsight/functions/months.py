"""Calendar-month arithmetic.

Differences ignore the day of the month: 31 January and 1 February are one month apart.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_of_day(number: int | None) -> Column:
    """Convert days since 1970-01-01 to a date column, avoiding Python's year 9999 limit."""
    return F.date_from_unix_date(F.lit(number).cast("int"))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Count calendar months from ``start`` to ``end``; negative if ``end`` is in an earlier month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_starts(start: Column | str, end: Column | str) -> Column:
    """Return an array of the first day of each month from ``start`` to ``end``, inclusive."""
    offsets = F.sequence(F.lit(0), month_diff(start, end))
    return F.transform(offsets, lambda offset: F.add_months(month_start(start), offset))


def next_month_start(date_col: Column | str) -> Column:
    """Return the first day of the month following ``date_col``."""
    return F.date_add(F.last_day(date_col), 1)


def month_label(date_col: Column | str) -> Column:
    """Format the month as a chart label, e.g. ``Mar 2022``."""
    return F.date_format(date_col, "MMM yyyy")


def cohort_label(date_col: Column | str) -> Column:
    """Format the month as a sortable cohort label, e.g. ``2022-03``."""
    return F.date_format(date_col, "yyyy-MM")
