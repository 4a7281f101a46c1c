"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a 64-bit hash ring. Rows are assigned in key hash order, each
to the first node clockwise whose shard has spare capacity. This guarantees balance, and adding a
shard reassigns little more than that shard's share of the rows.

All rows in an arc (the range between adjacent nodes) have the same probe sequence, so assignment
runs once per arc, on row counts. Spark counts the rows per arc and ranks them; only the counts are
collected to the driver.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.ranking import range_partition, with_position
from tillsight.sources.files import publishing


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring with bounded shard loads.

    ``slack`` is the fraction by which a shard may exceed the mean row count. At 0, shard row
    counts differ by at most one.
    """

    shards: int
    virtual_nodes: int = 512
    slack: float = 0.0

    def __post_init__(self) -> None:
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs a shard, a virtual node and a slack of at least 0"
            )

    @cached_property
    def points(self) -> list[tuple[int, int]]:
        """The (signed hash, shard) pair of every virtual node, in clockwise order."""
        return sorted(
            (xxhash.xxh64_intdigest(f"{shard}/{node}".encode()) - 2**63, shard)
            for shard in range(self.shards)
            for node in range(self.virtual_nodes)
        )

    def capacities(self, num_rows: int) -> list[int]:
        """Return the maximum row count for each shard."""
        base_capacity, remainder = divmod(
            num_rows + math.ceil(num_rows * self.slack), self.shards
        )
        return [base_capacity + (shard < remainder) for shard in range(self.shards)]

    def walk(self, rows_per_arc: Mapping[int, int]) -> list[tuple[int, int, int]]:
        """Assign rows to shards in ring order, returning (first rank, shard, first slot) per run."""
        capacities = self.capacities(sum(rows_per_arc.values()))
        loads, runs, rank = [0] * self.shards, [], 0
        for node_idx, remaining in sorted(rows_per_arc.items()):
            while remaining:
                shard = self.points[node_idx % len(self.points)][1]
                if num_assigned := min(remaining, capacities[shard] - loads[shard]):
                    runs.append((rank, shard, loads[shard]))
                    loads[shard] += num_assigned
                    rank += num_assigned
                    remaining -= num_assigned
                node_idx += 1
        return runs


def _find_ring_index(ring: HashRing, hash_col: str) -> Column:
    """Return the index of the first virtual node at or after each hash."""
    node_hashes = np.array([node_hash for node_hash, _ in ring.points], np.int64)

    @F.arrow_udf("long")
    def find_node_index(values: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(node_hashes, values.to_numpy()))

    return find_node_index(hash_col)


def _rank_to_placement(runs: list[tuple[int, int, int]], ranks: Column) -> Column:
    first_ranks, shards, first_slots = np.array(runs, np.int64).reshape(-1, 3).T

    @F.arrow_udf("shard int, slot long")
    def find_placement(values: pa.Array) -> pa.Array:
        rank = values.to_numpy()
        run_idx = np.searchsorted(first_ranks, rank, side="right") - 1
        slot = first_slots[run_idx] + rank - first_ranks[run_idx]
        return pa.StructArray.from_arrays(
            [shards[run_idx].astype(np.int32), slot], ["shard", "slot"]
        )

    return find_placement(ranks)


def assign_shards(df: DataFrame, ring: HashRing, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous zero-based index within its shard.

    All rows and columns are preserved, except that existing ``shard`` and ``slot`` columns are
    replaced. Null keys are hashed like any other value. Rows with equal keys, including duplicate
    rows, are assigned consecutively in input order and overflow to other shards as usual, so even
    a heavily skewed key is distributed. Non-key columns do not affect the assignment, and empty
    input produces empty output.
    """
    hashed = df.select(
        F.xxhash64(key).alias("hash"),
        F.monotonically_increasing_id().alias("arrival"),
        F.struct("*").dropFields("shard", "slot").alias("row"),
    )
    ordered = range_partition(hashed, ["hash", "arrival"])
    runs = ring.walk(
        dict(ordered.groupBy(_find_ring_index(ring, "hash")).count().collect())
    )
    sharded = with_position(ordered).withColumn(
        "place", _rank_to_placement(runs, F.col("position") - 1)
    )
    return sharded.select("row.*", "place.*")


def write_shards(df: DataFrame, ring: HashRing, path: str, key: str = "doc_id") -> None:
    """Publish Parquet output partitioned as ``shard=N``. Each file holds a range of slots."""
    sharded = assign_shards(df, ring, key).orderBy("shard", "slot")
    with publishing(df.sparkSession, path) as staging_path:
        sharded.write.partitionBy("shard").parquet(staging_path)
