"""Input schemas and validation helpers that fail a job on a schema mismatch.

Monetary amounts are in rupees. The ``_pct`` columns are fractions: 0.25 means 25%.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 2)
# Wide enough for any price times any quantity, at any discount.
LINE_AMOUNT = DecimalType(29, 2)
MONEY_TOTAL = DecimalType(38, 2)
RATE = DecimalType(5, 4)


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def build_schema(*shared: StructField, **columns: DataType) -> StructType:
    """Build a schema from the ``shared`` fields, followed by one field per keyword argument."""
    return StructType(
        [*shared, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


ORDER_LINES = build_schema(
    order_id=TEXT,
    customer_id=TEXT,
    order_date=DATE,
    region=TEXT,
    category=TEXT,
    unit_price=MONEY,
    quantity=INT,
    discount_pct=RATE,
    revenue=MONEY,
    margin_pct=RATE,
)

# CSV order lines, where revenue may be a derived value rather than the booked amount.
PUBLISHED_LINES = build_schema(
    **{field.name: field.dataType for field in ORDER_LINES} | {"revenue": LINE_AMOUNT}
)

LOADED_LINES = build_schema(*ORDER_LINES, loaded_at=TIMESTAMP)

CUSTOMERS = build_schema(
    customer_id=TEXT, segment_true=TEXT, region=TEXT, signup_date=DATE
)

CATEGORIES = build_schema(
    category=TEXT, price_min=MONEY, price_max=MONEY, margin_pct=RATE
)

CHECKOUT_LINES = build_schema(
    order_no=LONG,
    customer_no=LONG,
    ordered_at=TIMESTAMP,
    category=TEXT,
    quoted_price=MONEY,
    quantity=INT,
    discount_pct=RATE,
)

FILE_LINES = build_schema(file_name=TEXT, line_no=LONG, line_text=TEXT)

RISK_SCORES = build_schema(customer_id=TEXT, scorer=TEXT, scored_on=DATE, score=DOUBLE)

RFM = build_schema(
    customer_id=TEXT,
    last_order=DATE,
    frequency=LONG,
    monetary=MONEY_TOTAL,
    recency=INT,
    r_score=INT,
    f_score=INT,
    m_score=INT,
    rfm_sum=INT,
    segment=TEXT,
    region=TEXT,
    segment_true=TEXT,
)


def column_named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def require_columns(
    present: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise a :class:`SchemaError` naming ``source`` if any required column is missing."""
    missing = sorted(set(required) - set(present))
    if missing:
        raise SchemaError(f"{source} lacks column(s): {', '.join(missing)}")


def require_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select the ``schema`` columns from ``df``, raising if any is missing or has the wrong type.

    ``TimestampType`` is accepted for ``TimestampNTZType`` and converted in the session time zone.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    require_columns(actual_types, schema.names, source)
    for field in schema:
        actual = (
            TIMESTAMP
            if actual_types[field.name] == TimestampType()
            else actual_types[field.name]
        )
        if actual != field.dataType:
            raise SchemaError(
                f"{source} holds {field.name} as {actual.simpleString()}, "
                f"not {field.dataType.simpleString()}"
            )
    return cast_to(df, schema)


def cast_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast the columns of ``df`` to match ``schema``."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.select(*(F.col(field.name).cast(field.dataType) for field in schema))
