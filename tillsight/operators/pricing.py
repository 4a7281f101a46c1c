"""Transform raw checkout lines into priced order lines."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.money import (
    PRICE_CEILING,
    PRICE_FLOOR,
    net_revenue,
    price_limits,
)
from tillsight.schemas import LINE_AMOUNT, MONEY, ORDER_LINES

FIRST_ORDER_NUMBER = 100_000


def business_keys(checkouts: DataFrame) -> DataFrame:
    """Add human-readable business keys, such as ``ORD100042`` and ``CUST00077``."""
    order_number = F.col("order_no").cast("decimal(20,0)") + FIRST_ORDER_NUMBER
    customer_key = F.format_string("CUST%05d", "customer_no")
    return checkouts.withColumns(
        {
            "order_id": F.concat(F.lit("ORD"), order_number.cast("string")),
            "customer_id": F.when(F.col("customer_no").isNotNull(), customer_key),
        }
    )


def category_lookup(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Left join the price list on exact category; its columns are null for unmatched lines."""
    return lines.join(categories, "category", "left")


def clamp_price(
    lines: DataFrame, floor: Decimal = PRICE_FLOOR, ceiling: Decimal = PRICE_CEILING
) -> DataFrame:
    """Add ``unit_price``: the quoted price clamped to its category's price limits.

    Prices in unlisted categories are unchanged, and null prices stay null.
    """
    min_price, max_price = price_limits(floor, ceiling)
    clamped = F.least(F.greatest("quoted_price", min_price), max_price).cast(MONEY)
    return lines.withColumn(
        "unit_price", F.when(F.col("quoted_price").isNotNull(), clamped)
    )


def line_revenue(lines: DataFrame) -> DataFrame:
    """Add ``revenue``: price times quantity, net of the discount, to 2 decimal places."""
    return lines.withColumn("revenue", net_revenue().cast(LINE_AMOUNT))


def _clamp_checkout_prices(checkouts: DataFrame, categories: DataFrame) -> DataFrame:
    return (
        checkouts.withColumn("order_date", F.col("ordered_at").cast("date"))
        .transform(business_keys)
        .transform(category_lookup, categories)
        .transform(clamp_price)
    )


def price_checkouts(
    checkouts: DataFrame, accounts: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return one priced order line per checkout line, with the customer's home region.

    Both lookups are plain equi-joins on tables, so adaptive execution can split skewed partitions.
    """
    return (
        _clamp_checkout_prices(checkouts, categories)
        .transform(line_revenue)
        .join(accounts.select("customer_id", "region"), "customer_id", "left")
        .select(ORDER_LINES.names)
    )


def price_corrections(checkouts: DataFrame, categories: DataFrame) -> DataFrame:
    """Return checkout lines whose price was clamped, with the quoted and corrected prices."""
    return (
        _clamp_checkout_prices(checkouts, categories)
        .filter(F.col("unit_price") != F.col("quoted_price"))
        .select(
            "order_id",
            "customer_id",
            "order_date",
            "category",
            "quoted_price",
            "unit_price",
        )
    )
