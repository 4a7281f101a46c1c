"""Streaming ingestion of delivered CSV files. Previously loaded file names are skipped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillsight.jobs.ingest import Feed, load_files
from tillsight.sources.raw_files import add_line_numbers, with_file_origin
from tillsight.streaming.runner import build_file_stream_reader, build_store_writer


def build_line_ingest_writer(
    feed: Feed, file_lines: DataFrame, store_dir: str
) -> DataStreamWriter:
    """Build a stream writer that ingests numbered file lines.

    All lines of a file must arrive in the same batch.
    """
    return build_store_writer(
        file_lines, store_dir, lambda store, batch: load_files(store, feed, batch)
    )


def build_file_ingest_writer(
    spark: SparkSession, feed: Feed, landing_dir: str, store_dir: str
) -> DataStreamWriter:
    """Build a stream writer that ingests CSV files moved into ``landing_dir``."""
    raw_lines = with_file_origin(build_file_stream_reader(spark).text(landing_dir))
    return build_store_writer(
        raw_lines,
        store_dir,
        lambda store, batch: load_files(store, feed, add_line_numbers(batch)),
    )
