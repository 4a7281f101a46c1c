"""Conform order data from any source layout to the order-line and customer schemas.

A column mapping maps each target field to its source column. IDs keep their source type.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.nulls import all_not_null
from tillsight.functions.numbers import integer_divide
from tillsight.schemas import (
    CUSTOMERS,
    MONEY,
    ORDER_LINES,
    RATE,
    SchemaError,
    column_named,
    require_columns,
)

LINE_FIELDS = (
    "order_id",
    "customer_id",
    "order_date",
    "region",
    "category",
    "quantity",
)
# Either "amount" or "unit_price" is required. "amount" is price times quantity, before discount.
OPTIONAL_LINE_FIELDS = ("amount", "unit_price", "discount_pct", "margin_pct")

_FIELD_TYPES = {
    "order_date": "date",
    "quantity": "int",
    "amount": MONEY,
    "unit_price": "decimal(20,4)",
    "discount_pct": RATE,
    "margin_pct": RATE,
}


def _select_mapped_columns(
    source: DataFrame, mapping: Mapping[str, str], fields: Sequence[str]
) -> DataFrame:
    require_columns(mapping, fields, "the column mapping")
    require_columns(source.columns, mapping.values(), "the mapped source")
    return source.select(
        *(column_named(mapping[field]).alias(field) for field in fields)
    )


def _line_fields(mapping: Mapping[str, str]) -> list[str]:
    if unknown_fields := sorted(set(mapping) - {*LINE_FIELDS, *OPTIONAL_LINE_FIELDS}):
        raise SchemaError(
            f"the column mapping has unknown field(s): {', '.join(unknown_fields)}"
        )
    if "amount" not in mapping and "unit_price" not in mapping:
        raise SchemaError("the column mapping lacks both amount and unit_price")
    return [
        *LINE_FIELDS,
        *(field for field in OPTIONAL_LINE_FIELDS if field in mapping),
    ]


def parse_fields(
    source: DataFrame, mapping: Mapping[str, str], date_format: str, numeric_ids: bool
) -> DataFrame:
    """Parse mapped string columns into typed line fields, failing the job on invalid values."""
    field_types = _FIELD_TYPES | dict.fromkeys(
        ("order_id", "customer_id") if numeric_ids else (), "long"
    )

    def parse_field(field: str) -> Column:
        raw_value = F.col(field)
        parsed_value = raw_value.try_cast(field_types[field])
        if field == "order_date":
            parsed_value = F.try_to_date(raw_value, date_format)
        parse_error = F.raise_error(
            F.concat(F.lit(f"unreadable {mapping[field]}: "), raw_value)
        )
        return F.when(raw_value.isNotNull(), F.coalesce(parsed_value, parse_error))

    fields = _line_fields(mapping)
    typed_columns = {
        field: parse_field(field) for field in fields if field in field_types
    }
    return _select_mapped_columns(source, mapping, fields).withColumns(typed_columns)


def conform_transactions(
    source: DataFrame,
    mapping: Mapping[str, str],
    margin_rates: Mapping[str, Decimal] | None = None,
) -> DataFrame:
    """Convert each source row to an order line, deriving unit price, net revenue and margin rate.

    An unmapped discount defaults to 0, and an unmapped margin to the category's rate in
    ``margin_rates``. Non-finite or out-of-range numbers become null, as do values derived from
    them. Pass string input through :func:`parse_fields` first to fail on such values instead.
    """
    fields = _line_fields(mapping)
    lines = _select_mapped_columns(source, mapping, fields).withColumns(
        {
            field: F.col(field).try_cast(_FIELD_TYPES[field])
            for field in fields
            if field in _FIELD_TYPES
        }
    )
    unit_price_cents = integer_divide(
        (F.col("amount") * 100).cast("long"), F.nullifzero("quantity")
    )
    margin_map = F.create_map(*map(F.lit, chain(*(margin_rates or {}).items())))
    defaults = {
        "amount": F.col("unit_price") * F.col("quantity"),
        "unit_price": unit_price_cents * Decimal("0.01"),
        "discount_pct": F.lit(0).cast(RATE),
        "margin_pct": (
            margin_map[F.col("category")] if margin_rates else F.lit(None)
        ).cast(RATE),
    }
    return (
        lines.withColumns(
            {name: value for name, value in defaults.items() if name not in fields}
        )
        .withColumn("unit_price", F.col("unit_price").try_cast(MONEY))
        .withColumn(
            "revenue", (F.col("amount") * (1 - F.col("discount_pct"))).try_cast(MONEY)
        )
        .select(ORDER_LINES.names)
    )


def accounts_from_lines(lines: DataFrame) -> DataFrame:
    """Derive one account per buyer, with their minimum region and first order date as signup."""
    return (
        lines.filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(F.min("region").alias("region"), F.min("order_date").alias("signup_date"))
        .withColumn("segment_true", F.lit(None).cast("string"))
        .select(CUSTOMERS.names)
    )


def conform_customers(
    source: DataFrame, mapping: Mapping[str, str], lines: DataFrame
) -> DataFrame:
    """Convert each source row to a customer account.

    If signup_date is not mapped, it defaults to the customer's first order date in ``lines``.
    """
    if "signup_date" in mapping:
        customers = _select_mapped_columns(source, mapping, CUSTOMERS.names)
        return customers.withColumn(
            "signup_date", F.col("signup_date").try_cast("date")
        )
    customers = _select_mapped_columns(
        source, mapping, ("customer_id", "segment_true", "region")
    )
    first_purchases = lines.groupBy("customer_id").agg(
        F.min("order_date").alias("signup_date")
    )
    return customers.join(first_purchases, "customer_id", "left")
