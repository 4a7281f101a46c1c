"""Skew-aware aggregations and joins that keep task size stable as a table grows.

Spark partially aggregates each input split before the shuffle. With few rows per key, this barely
reduces the data yet holds the whole split in memory, and the shuffle partition count does not
scale with table size. These helpers repartition by key first, deriving the partition count from
the row count. Skewed (heavy) keys are detected by sampling and handled separately.
Sampling affects only partition balance, never the result.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000

_MIN_ROWS_PER_TASK = 100
_MIN_HEAVY_ROWS = 1_000
# Expected number of sampled rows for a key at the skew threshold.
_MIN_SAMPLE_HITS = 50

Transform = Callable[[DataFrame], DataFrame]


def partition_count(df: DataFrame, num_rows: int) -> int:
    """Return the session's shuffle partition count, adjusted to keep rows per task in bounds."""
    default = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        min(default, 1 + num_rows // _MIN_ROWS_PER_TASK),
        math.ceil(num_rows / ROWS_PER_TASK),
    )


@dataclass(frozen=True)
class _PartitionPlan:
    """A partition count and a predicate for skewed keys, which would fill half a partition."""

    partitions: int
    heavy: Column

    @classmethod
    def of(cls, df: DataFrame, key: str) -> Self:
        num_rows = df.count()
        partitions = partition_count(df, num_rows)
        skew_threshold = max(num_rows / partitions / 2, _MIN_HEAVY_ROWS)
        if num_rows < skew_threshold:
            return cls(partitions, F.lit(False))
        # Unlike the key, its hash is never null.
        key_hash = F.xxhash64(key)
        sample = df.select(key_hash.alias("mark")).sample(
            _MIN_SAMPLE_HITS / skew_threshold, seed=0
        )
        skewed = (
            sample.groupBy("mark")
            .count()
            .filter(F.col("count") >= _MIN_SAMPLE_HITS)
            .collect()
        )
        return cls(partitions, key_hash.isin([row.mark for row in skewed]))


def aggregate_by_key(
    df: DataFrame, key: str, aggregate: Transform, if_heavy: Transform | None = None
) -> DataFrame:
    """Compute ``aggregate(df)`` with skew handling. No group may span multiple ``key`` values.

    If ``aggregate`` holds a whole group in memory, pass ``if_heavy`` as a fallback for skewed keys.
    ``df`` is scanned several times, so it should be a stored or staged table.
    """
    plan = _PartitionPlan.of(df, key)
    non_skewed = df.filter(~plan.heavy).repartition(plan.partitions, key)
    return aggregate(non_skewed).unionByName(
        (if_heavy or aggregate)(df.filter(plan.heavy))
    )


def deal_by_key(df: DataFrame, key: str, condense: Transform) -> DataFrame:
    """Repartition ``df`` by ``key`` after pre-aggregating skewed keys with ``condense``.

    ``df`` is scanned several times, so it should be a stored or staged table.
    """
    plan = _PartitionPlan.of(df, key)
    combined = df.filter(~plan.heavy).unionByName(condense(df.filter(plan.heavy)))
    return combined.repartition(plan.partitions, key)


def attach_by_key(
    df: DataFrame, facts: DataFrame, key: str, keyed_like: DataFrame
) -> DataFrame:
    """Left join ``df`` with ``facts``, salting skewed keys to distribute them across tasks.

    ``keyed_like`` must have the same keys as ``df`` and be cheap to scan. If ``facts`` is small, a
    plain join is used so that Spark can broadcast it.
    """
    if facts.count() <= ROWS_PER_TASK:
        return df.join(facts, key, "left")
    plan = _PartitionPlan.of(keyed_like, key)
    join_keys = [key, "_lane"]
    num_salts = F.when(plan.heavy, plan.partitions).otherwise(1).cast("long")
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *keyed_like.columns), num_salts)
    left = df.withColumn("_lane", salt).repartition(plan.partitions, *join_keys)
    right = facts.withColumn("_lane", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return left.join(
        right.repartition(plan.partitions, *join_keys), join_keys, "left"
    ).drop("_lane")
