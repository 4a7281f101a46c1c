"""Strict parsing of single-line CSV records.

``from_csv`` is lenient: it accepts unclosed quotes, rounds excess decimal places and parses
``"1,249.00"`` as a number. Feed validation must reject such lines, so it uses these expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType, StringType

# RFC 4180 fields. Possessive quantifiers keep matching linear and avoid stack overflows on
# long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def split_csv_record(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null unless it is one valid record."""
    is_simple = ~(line.contains('"') | line.contains("\r") | line.contains("\n"))
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(is_simple, F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), quoted_fields
    )


def field_text(field: Column) -> Column:
    """Unquote and unescape a CSV field. Empty fields, quoted or not, become null."""
    unquoted = field.substr(F.lit(2), F.length(field) - 2)
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast text to ``data_type``, returning null unless it is a valid value in the exact format."""
    match data_type:
        case StringType():
            return text
        case DateType():
            pattern = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
        case IntegerType():
            pattern = "-?[0-9]{1,9}"
        case DecimalType(precision=precision, scale=scale):
            pattern = rf"-?[0-9]{{1,{precision - scale}}}(?:\.[0-9]{{1,{scale}}})?"
        case _:
            raise TypeError(f"a feed cannot hold {data_type.simpleString()} values")
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
