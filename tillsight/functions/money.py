"""Revenue, margin and price limit expressions for order lines."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid prices range from 80% of the category's minimum list price to 130% of its maximum.
PRICE_FLOOR = Decimal("0.8")
PRICE_CEILING = Decimal("1.3")


def net_revenue() -> Column:
    """Return ``unit_price * quantity * (1 - discount_pct)`` to 2 decimals, ties away from zero."""
    return F.round(
        F.col("unit_price") * F.col("quantity") * (1 - F.col("discount_pct")), 2
    )


def margin() -> Column:
    """Return ``revenue * margin_pct`` without rounding."""
    return F.col("revenue") * F.col("margin_pct")


def price_limits(
    floor_factor: Decimal = PRICE_FLOOR, ceiling_factor: Decimal = PRICE_CEILING
) -> tuple[Column, Column]:
    """Return the lower and upper unit price bounds, based on ``price_min`` and ``price_max``."""
    return F.col("price_min") * floor_factor, F.col("price_max") * ceiling_factor
