"""Persist intermediate results in the shared directory set by ``spark.checkpoint.dir``.

Reused results are written there instead of cached in executor memory, so they survive executor
loss without being recomputed.
"""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from tillsight.sources.files import join_path, make_temp_path, generate_unique_name

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_APP_SUBDIR = "tillsight"


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, using it for checkpoints if none is set.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillsight-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return join_path(
        ensure_shared_dir(spark), _APP_SUBDIR, generate_unique_name(prefix)
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint. Best for results that are read in full."""
    ensure_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Eagerly write ``df`` to a temporary Parquet table that lasts until the application exits.

    Slightly more expensive than :func:`materialize`, but enables column pruning on later reads
    and gives the planner the actual table size for choosing a join strategy.
    """
    spark = df.sparkSession
    staging_path = make_temp_path(
        spark, join_path(ensure_shared_dir(spark), _APP_SUBDIR)
    )
    df.write.parquet(staging_path, compression=compression)
    return spark.read.schema(df.schema).parquet(staging_path)
