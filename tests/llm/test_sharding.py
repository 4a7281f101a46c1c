import zlib
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import assert_rows_equal, read_table_rows
from tillsight.llm.queries import document_shards
from tillsight.llm.sharding import HashRing, assign_shards


def reference_assign_shards(
    ring: HashRing, hashes: list[tuple[int, int]]
) -> list[tuple[int, int, int]]:
    capacities = ring.capacities(len(hashes))
    loads = Counter()
    assignments = []
    for key_hash, key in sorted(hashes):
        node_index = bisect_left(ring.points, (key_hash, 0))
        while (
            loads[shard := ring.points[node_index % len(ring.points)][1]]
            == capacities[shard]
        ):
            node_index += 1
        assignments.append((key, shard, loads[shard]))
        loads[shard] += 1
    return assignments


def assert_balanced_and_contiguous(rows, n_shards: int) -> None:
    sizes = Counter(row.shard for row in rows)
    assert set(sizes) == set(range(n_shards))
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {
        (s, i) for s in sizes for i in range(sizes[s])
    }


@pytest.mark.parametrize(
    "ring", [HashRing(7, virtual_nodes=2), HashRing(5, virtual_nodes=3, slack=0.2)]
)
def test_shard_assignment_matches_sequential_reference(spark, ring):
    df = spark.range(1003).toDF("doc_id")
    hashes = df.select(F.xxhash64("doc_id"), "doc_id").collect()
    assert_rows_equal(assign_shards(df, ring), reference_assign_shards(ring, hashes))


def test_adding_a_shard_reassigns_few_rows(spark):
    df = spark.range(50_000).toDF("doc_id")
    before, after = (
        assign_shards(df, HashRing(n)).select("doc_id", "shard") for n in (24, 25)
    )
    assert before.exceptAll(after).count() < 2.5 * 50_000 / 25


def test_hash_ring_rejects_zero_shards():
    with pytest.raises(ValueError):
        HashRing(0)


def test_query_returns_metadata_and_shard_for_every_document(spark, small_dir):
    rows = document_shards(spark, small_dir).collect()
    docs = read_table_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows")
        for doc_id, text in docs
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert_balanced_and_contiguous(rows, 24)
