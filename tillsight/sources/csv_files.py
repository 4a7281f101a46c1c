"""Read and write CSV with headers. Strings round-trip exactly, except empty ones become null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillsight import schemas
from tillsight.sources.files import renumber_part_files, publishing

# RFC 4180. By default Spark escapes with backslashes, trims text and drops quoted NUL characters.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "mode": "FAILFAST",
    "enforceSchema": False,
    "enableDateTimeParsingFallback": False,
}

# Each file is read by a single task, so cap its size. This is about 100 MB of order lines.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a directory of CSV files with headers, replacing any existing output.

    Reading the files in name order preserves the row order of ``df``.
    """
    with publishing(df.sparkSession, path) as staging_path:
        df.write.options(
            **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
        ).csv(staging_path)
        renumber_part_files(df.sparkSession, staging_path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, splittable: bool = False
) -> DataFrame:
    """Read the ``schema`` columns from a CSV file or a directory of files with the same header.

    Columns are matched by header name and extra columns are ignored. A missing column fails
    immediately; a malformed value fails the job only when its column is read.

    Fields may contain line breaks, so each file is read by a single task and large inputs should
    be split into multiple files. Set ``splittable`` only if every record is a single line: files
    are then split across tasks, and lines containing only spaces are skipped.
    """
    header = (
        spark.read.options(**_STRICT_READ_OPTIONS).csv(path, multiLine=True).columns
    )
    schemas.require_columns(header, schema.names, path)
    fields_by_name = {field.name: field for field in schema}
    file_schema = StructType(
        [fields_by_name.get(name, StructField(name, schemas.TEXT)) for name in header]
    )
    reader = spark.read.options(**_STRICT_READ_OPTIONS).schema(file_schema)
    output_cols = map(schemas.column_named, schema.names)
    return reader.csv(path, multiLine=not splittable).select(*output_cols)


def read_transactions(
    spark: SparkSession, path: str, splittable: bool = False
) -> DataFrame:
    """Read order lines from CSV."""
    return read_csv(spark, path, schemas.PUBLISHED_LINES, splittable)


def read_customers(
    spark: SparkSession, path: str, splittable: bool = False
) -> DataFrame:
    """Read customer accounts from CSV."""
    return read_csv(spark, path, schemas.CUSTOMERS, splittable)


def read_rfm(spark: SparkSession, path: str) -> DataFrame:
    """Read the customer RFM scores and segments written by the sales analysis."""
    return read_csv(spark, path, schemas.RFM)


def sort_transactions(lines: DataFrame) -> DataFrame:
    """Sort order lines by date for export, with nulls last.

    The source partition ID breaks ties. This lets a skewed date span multiple files even if its
    rows are identical, and is deterministic across task retries.
    """
    return (
        lines.withColumn("_origin", F.spark_partition_id())
        .orderBy(F.asc_nulls_last("order_date"), "_origin")
        .drop("_origin")
    )
