"""Read incoming files as a stream and apply each micro-batch to a store exactly once.

The streaming jobs set no watermark, because late-arriving lines must never be dropped. Each returns
a ``DataStreamWriter``: set a trigger and start it, or pass it to :func:`run_available_now`.
"""

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from tillsight.schemas import require_schema
from tillsight.sources.files import join_path, is_file
from tillsight.sources.store import Transaction, transaction

# Limits the work lost if a stream is interrupted while processing a backlog.
BATCH_BYTES_PER_CORE = 256 * 2**20


def build_file_stream_reader(
    spark: SparkSession, in_batches: bool = True
) -> DataStreamReader:
    """Build a file stream reader. If ``in_batches`` is false, all pending files form one batch."""
    # By default Spark skips a file that is a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if not in_batches:
        return reader
    num_cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", BATCH_BYTES_PER_CORE * num_cores)


def read_table_stream(
    spark: SparkSession, path: str, schema: StructType, in_batches: bool = True
) -> DataFrame:
    """Stream a single Parquet file, or the existing and new files in the directory ``path``.

    As in batch jobs, the schema is validated up front: a missing column or type mismatch fails.
    """
    if spark.read.schema(schema).parquet(path).inputFiles():
        require_schema(spark.read.parquet(path), schema, path)
    if is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob matching only this file.
        parent_dir, file_name = posixpath.split(path)
        path = join_path(parent_dir, f"{{{file_name}}}")
    return build_file_stream_reader(spark, in_batches).schema(schema).parquet(path)


def build_store_writer(
    stream: DataFrame,
    store_dir: str,
    apply_batch: Callable[[Transaction, DataFrame], object],
) -> DataStreamWriter:
    """Build a stream writer that runs ``apply_batch`` in one transaction per micro-batch.

    The batch ID is committed with the tables, so a batch replayed after a restart is skipped.
    The checkpoint is kept inside the store directory so that the two cannot be mismatched.
    """

    def apply_idempotently(batch: DataFrame, batch_id: int) -> None:
        with transaction(batch.sparkSession, store_dir) as store:
            if batch_id > store.progress.get("batch_id", -1):
                apply_batch(store, batch)
                store.progress["batch_id"] = batch_id
            else:
                # A stateful query commits its state only if the batch is consumed.
                batch.write.format("noop").mode("append").save()

    return stream.writeStream.foreachBatch(apply_idempotently).option(
        "checkpointLocation", join_path(store_dir, "stream_checkpoint")
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
