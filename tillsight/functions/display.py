"""Dashboard formatting for amounts, counts and rates, using half-up rounding on exact decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Indian numbering system units, largest first: (divisor, decimal places, suffix).
RUPEE_UNITS = ((10**7, 2, "Cr"), (10**5, 2, "L"), (10**3, 1, "K"))

# Leaves enough spare precision to divide by the largest unit without rounding.
_AMOUNT_TYPE = DecimalType(28, 2)
_RATE_TYPE = DecimalType(24, 6)


def _format_decimal(value: Column, scale: int) -> Column:
    return value.cast(DecimalType(38, scale)).cast("string")


def rupee_text(amount: Column) -> Column:
    """Format an amount in the largest applicable unit, e.g. ``₹73.55Cr``, ``₹21.8K`` or ``₹640``."""
    decimal_amount = amount.cast(_AMOUNT_TYPE)
    unit_cases = (
        F.when(
            decimal_amount >= divisor,
            F.concat(_format_decimal(decimal_amount / divisor, scale), F.lit(suffix)),
        )
        for divisor, scale, suffix in RUPEE_UNITS
    )
    return F.concat(
        F.lit("₹"), F.coalesce(*unit_cases, _format_decimal(decimal_amount, 0))
    )


def count_text(count: Column) -> Column:
    """Format a count with Indian digit grouping, e.g. ``12,34,567``."""
    return F.regexp_replace(count.cast("string"), r"(\d)(?=(\d\d)*\d{3}$)", "$1,")


def percent_text(rate: Column, scale: int = 0) -> Column:
    """Format a fraction as a percentage, e.g. ``83%`` or ``12.0%``."""
    return F.concat(_format_decimal(rate.cast(_RATE_TYPE) * 100, scale), F.lit("%"))


def rate_text(rate: Column) -> Column:
    """Format a fraction in decimal notation without trailing zeros, e.g. ``0.85`` or ``1``."""
    return F.regexp_replace(rate.cast(_RATE_TYPE).cast("string"), r"\.?0+$", "")
