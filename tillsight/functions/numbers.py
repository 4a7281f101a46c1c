"""Sums, ratios and rounding.

Amounts are summed as decimals so that totals are independent of partitioning. They are cast to
double only for ratios and final output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def as_double(value: Column | str) -> Column:
    """Cast a column, given as an expression or a name, to double."""
    return (F.col(value) if isinstance(value, str) else value).cast("double")


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 for an empty or all-null group."""
    return F.coalesce(F.sum(value), F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return F.try_divide(as_double(numerator), as_double(denominator))


def mean(value: Column | str) -> Column:
    """Average the non-null values. Unlike ``avg``, this does not round the mean of decimals."""
    return safe_divide(F.sum(value), F.count(value))


def round_half_even(value: Column | str, scale: int = 0) -> Column:
    """Round half to even to ``scale`` decimal places by scaling the double, as NumPy does."""
    factor = 10.0**scale
    # Adding zero normalises -0.0 to 0.0.
    return F.rint(as_double(value) * factor) / factor + 0.0


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Divide and truncate toward zero, avoiding the precision loss of doubles."""
    return F.call_function("div", numerator, F.lit(denominator))


def quantile_bucket(rank: Column, row_count: Column, num_buckets: int) -> Column:
    """Return the quantile bucket of a 1-based rank: ``ceil(num_buckets * rank / row_count)``."""
    return integer_divide(rank * num_buckets + row_count - 1, row_count).cast("int")


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for final output."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: as_double(name) for name in decimal_columns})
