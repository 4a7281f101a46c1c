"""Line-level validation of incoming CSV files.

Input rows have file_name, line_no and line_text. The header (line 1) must contain each schema
column exactly once, in any order; extra columns are ignored. The first schema column is the ID.
Nothing is trimmed or case-folded, and empty fields are read as null.
"""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.functions.csv_records import field_text, split_csv_record, strict_cast
from tillsight.schemas import FILE_LINES

HEADER_LINE = 1
ACCEPTED = "accepted"

# In priority order: a rejected line gets the first reason that applies.
REJECTION_REASONS = ("bad_header", "malformed", "missing_id", "bad_value")


def parse_file_layouts(file_lines: DataFrame, schema: StructType) -> DataFrame:
    """Return field count (``width``) and column positions (``places``) per valid file header."""
    header_names = F.col("names")

    def appears_once(column: str) -> Column:
        return F.size(F.filter(header_names, lambda name: name == column)) == 1

    return (
        file_lines.filter(F.col("line_no") == HEADER_LINE)
        .select("file_name", "line_text")
        .distinct()
        .withColumn(
            "names", F.transform(split_csv_record(F.col("line_text")), field_text)
        )
        .filter(reduce(and_, map(appears_once, schema.names)))
        .select(
            "file_name",
            F.size(header_names).alias("width"),
            F.array(*(F.array_position(header_names, name) for name in schema.names))
            .cast("array<int>")
            .alias("places"),
        )
    )


def validate_lines(
    file_lines: DataFrame, layouts: DataFrame, schema: StructType
) -> DataFrame:
    """Add the typed columns of ``schema`` and a ``verdict``: accepted, or the rejection reason."""
    raw_columns = {
        f"_{name}": field_text(F.try_element_at("fields", F.col("places")[index]))
        for index, name in enumerate(schema.names)
    }
    typed_columns = {
        field.name: strict_cast(F.col(f"_{field.name}"), field.dataType)
        for field in schema
    }
    cast_failures = (
        F.col(f"_{name}").isNotNull() & F.col(name).isNull() for name in schema.names
    )
    failures = (
        F.col("width").isNull(),
        F.col("fields").isNull() | (F.size("fields") != F.col("width")),
        F.col(schema.names[0]).isNull(),
        reduce(or_, cast_failures),
    )
    reasons = (
        F.when(failed, reason)
        for failed, reason in zip(failures, REJECTION_REASONS, strict=True)
    )
    return (
        file_lines.join(layouts, "file_name", "left")
        .withColumn("fields", split_csv_record(F.col("line_text")))
        .withColumns(raw_columns)
        .withColumns(typed_columns)
        .withColumn("verdict", F.coalesce(*reasons, F.lit(ACCEPTED)))
        .select(*file_lines.columns, *typed_columns, "verdict")
    )


def _deduplicate_with_counts(lines: DataFrame) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count as ``copies``.

    Grouping by a single struct forces a shuffle. Grouping by the individual columns would reuse
    the partitioning of an earlier join on file_name, leaving a very large file in one task.
    """
    return (
        lines.groupBy(F.struct(*lines.columns).alias("line"))
        .agg(F.count("*").alias("copies"))
        .select("line.*", "copies")
    )


def validate_files(file_lines: DataFrame, schema: StructType) -> DataFrame:
    """Deduplicate, parse and validate every line after the header."""
    data_lines = file_lines.filter(F.col("line_no") > HEADER_LINE).select(
        FILE_LINES.names
    )
    distinct_lines = _deduplicate_with_counts(data_lines).drop("copies")
    return validate_lines(
        distinct_lines, parse_file_layouts(file_lines, schema), schema
    )


def audit_files(file_lines: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per file with header status and duplicate, rejected and accepted line counts.

    Lines are validated before deduplication, so that it shuffles verdicts rather than line text.
    """
    is_data = F.col("line_no") > HEADER_LINE
    return (
        validate_lines(file_lines, parse_file_layouts(file_lines, schema), schema)
        .select("file_name", "line_no", "verdict")
        .transform(_deduplicate_with_counts)
        .groupBy("file_name")
        .agg(
            F.every(F.col("verdict") != "bad_header").alias("header_ok"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
            F.count_if(is_data).alias("data_lines"),
            *(
                F.count_if(is_data & (F.col("verdict") == verdict)).alias(verdict)
                for verdict in (*REJECTION_REASONS, ACCEPTED)
            ),
        )
    )
