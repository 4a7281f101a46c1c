"""Read raw text files as a table of numbered lines: file_name, line_no, line_text."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.sources.scratch import stage


def with_file_origin(text_df: DataFrame) -> DataFrame:
    """Tag the rows of a batch or streaming text source with the file split they were read from."""
    # Spark URI-encodes the file name. Escape literal plus signs so they aren't decoded as spaces.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return text_df.select(
        F.col("_metadata.file_path").alias("file_path"),
        file_name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Add 1-based, per-file line numbers to the output of :func:`with_file_origin`.

    Each split of a large file is numbered by the task that reads it, then offset by the
    line count of the file's preceding splits.
    """
    split_keys = ["file_path", "split_start"]
    lines = stage(text_df.withColumn("serial", F.monotonically_increasing_id()))
    cumulative_window = Window.partitionBy("file_path").orderBy("split_start")
    offsets = (
        lines.groupBy(split_keys)
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            *split_keys,
            (F.sum("lines").over(cumulative_window) - F.col("last_serial")).alias(
                "shift"
            )
        )
    )
    return lines.join(offsets, split_keys).select(
        "file_name", (F.col("serial") + F.col("shift")).alias("line_no"), "line_text"
    )


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, directory or glob pattern as numbered lines."""
    return add_line_numbers(with_file_origin(spark.read.text(path)))
