"""Audit the replicas of a WARC collection using Merkle trees.

Each replica is read once, in place, and only digests are shuffled. Record hashes roll up into
offset ranges, then archives, then the replica's root. Matching roots mean the replicas are
identical. Otherwise the audit descends only the mismatched branches to the record level, and a
majority vote across replicas identifies the corrupt copy.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.llm.batches import (
    Batches,
    Columns,
    iter_chunks,
    map_batches,
    to_utf8_bytes,
)
from tillsight.llm.joins import lookup
from tillsight.llm.warc import (
    Content,
    Record,
    list_replicas,
    open_archive,
    split_records,
)
from tillsight.sources.scratch import stage

# Archives are hash-bucketed by name (the ``shelf`` field) to limit each node's fan-out.
_BUCKET_BITS = 20

# Tree levels above the records. A node key is a truncated record address, defined by:
# (low bucket bits to keep, whether to include the archive name, low offset bits to clear).
_LEVELS = (
    (_BUCKET_BITS, True, 16),
    (_BUCKET_BITS, True, 23),
    (_BUCKET_BITS, True, 63),
    (_BUCKET_BITS // 2, False, 63),
    (0, False, 63),
)

_HASH_CHUNK_BYTES = 1 << 20
_LEAF_BATCH_SIZE = 10_000
_LEAF_SCHEMA = "replica string, archive string, offset long, length long, record_id string, digest string"


def _parent_node(level: int) -> Column:
    """Return the parent key of a ``node`` at the given level. Records are level 0."""
    bucket_bits, include_archive, offset_bits = _LEVELS[level]
    return F.struct(
        (F.col("node.shelf") % (1 << bucket_bits)).alias("shelf"),
        (F.col("node.archive") if include_archive else F.lit("")).alias("archive"),
        F.shiftleft(F.shiftright("node.offset", offset_bits), offset_bits).alias(
            "offset"
        ),
    )


def _iter_leaves(replica: str, archive: str, content: Content) -> Iterator[tuple]:
    records = split_records(content, archive.endswith(".gz"))
    for offset, end, record_id in records if content else [Record(0, 0, None)]:
        digest = hashlib.sha256()
        for start in range(offset, end, _HASH_CHUNK_BYTES):
            digest.update(content[start : min(start + _HASH_CHUNK_BYTES, end)])
        yield replica, archive, offset, end - offset, record_id, digest.hexdigest()


def _iter_file_leaves(replica: str, archive: str, uri: str) -> Iterator[tuple]:
    with open_archive(uri) as content:
        yield from _iter_leaves(replica, archive, content)


def _hash_records(
    archives: DataFrame, leaf_fn: Callable[..., Iterator[tuple]]
) -> DataFrame:
    def hash_batches(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_chunks(batches):
            leaves = chain.from_iterable(map(leaf_fn, *chunk.to_pydict().values()))
            while leaf_batch := list(islice(leaves, _LEAF_BATCH_SIZE)):
                yield list(zip(*leaf_batch, strict=True))

    return map_batches(archives, hash_batches, _LEAF_SCHEMA)


@dataclass(frozen=True)
class MerkleTrees:
    """Merkle trees for all replicas: one (replica, node, digest) DataFrame per level, leaves first."""

    levels: list[DataFrame]

    def roots(self) -> dict[str, str]:
        """Return each replica's root digest, which can be stored as its checksum."""
        return dict(self.levels[-1].select("replica", "digest").collect())


def build_merkle_trees(archives: DataFrame) -> MerkleTrees:
    """Build one SHA-256 Merkle tree per replica from (replica, archive, content) rows.

    All bytes are hashed, including those outside any readable record. A null name is treated as
    empty, and null content as an empty file with one zero-length leaf. Duplicate rows count once;
    different files with the same name are both hashed. Other columns are ignored.
    """
    inputs = archives.select(
        F.col("replica").cast("string"), "archive", to_utf8_bytes("content")
    ).fillna("")
    return _build_trees_from_leaves(_hash_records(inputs, _iter_leaves))


def build_merkle_trees_from_folders(
    spark: SparkSession, folders: Mapping[str, str]
) -> MerkleTrees:
    """Build trees from the archives in each replica's folder. See :func:`build_merkle_trees`.

    Tasks stream the files, so an archive or a record of any size takes a few megabytes of memory.
    """
    return _build_trees_from_leaves(
        _hash_records(list_replicas(spark, folders), _iter_file_leaves)
    )


def _build_trees_from_leaves(records: DataFrame) -> MerkleTrees:
    bucket = F.pmod(F.xxhash64("archive"), F.lit(1 << _BUCKET_BITS)).alias("shelf")
    node = F.struct(bucket, "archive", "offset").alias("node")
    levels = [stage(records.select("replica", node, "digest", "length", "record_id"))]
    children = F.to_json(F.sort_array(F.collect_set(F.struct("node", "digest"))))
    for level in range(len(_LEVELS)):
        parents = (
            levels[level]
            .groupBy("replica", _parent_node(level))
            .agg(F.sha2(children, 256))
        )
        levels.append(stage(parents.toDF("replica", "node", "digest")))
    return MerkleTrees(levels)


def _find_mismatched_nodes(nodes: DataFrame, n_replicas: int) -> DataFrame:
    """Return nodes that are missing from a replica or whose digests differ."""
    n_present = F.size(F.collect_set("replica"))
    n_digests = F.size(F.collect_set("digest"))
    compared = nodes.groupBy("node").agg(
        ((n_present < n_replicas) | (n_digests > 1)).alias("differs")
    )
    return compared.filter("differs").select("node")


def _find_candidate_records(trees: MerkleTrees, n_replicas: int) -> DataFrame:
    """Return records under mismatched branches. With few mismatches, intact branches are not shuffled."""
    branches = trees.levels[-1]
    for level in reversed(range(len(_LEVELS))):
        mismatched_parents = _find_mismatched_nodes(branches, n_replicas).toDF("parent")
        children = trees.levels[level].withColumn("parent", _parent_node(level))
        branches = lookup(children, mismatched_parents, "parent", "left_semi").drop(
            "parent"
        )
    return stage(branches)


def find_corrupt_records(trees: MerkleTrees, replicas: Iterable[str] = ()) -> DataFrame:
    """Return one row for each record where a replica differs from the majority.

    Returns replica, archive, offset, length, record_id, ``found_sha256``, ``expected_sha256`` and
    ``finding``: the record is ``altered``, ``missing``, or ``unexpected`` at that offset. Without a
    strict majority, as in a two-replica tie, every copy is ``disputed``. Length and id come from
    the majority if it has the record. Identical replicas, or fewer than two, return no rows.

    A replica that has lost all its archives has no tree. List it in ``replicas`` to include it in
    the vote and the results.
    """
    roots = dict.fromkeys(replicas) | trees.roots()
    roots_differ = len(set(roots.values())) > 1
    records = (
        _find_candidate_records(trees, len(roots))
        if roots_differ
        else trees.levels[0].limit(0)
    )

    digest = F.col("digest")
    expected = F.col("expected")
    votes = F.count("*").over(Window.partitionBy("node", "digest"))
    majority_record = F.when(
        F.col("in_majority"), F.struct("digest", "length", "record_id")
    )
    finding = (
        F.when(expected.isNull(), "disputed")
        .when(digest.isNull(), "missing")
        .when(expected.digest.isNull(), "unexpected")
        .otherwise("altered")
    )
    return (
        _find_mismatched_nodes(records, len(roots))
        .withColumn("replica", F.explode(F.lit(sorted(roots)).cast("array<string>")))
        .join(records, ["node", "replica"], "left")
        .withColumn("in_majority", 2 * votes > len(roots))
        .withColumn("expected", F.max(majority_record).over(Window.partitionBy("node")))
        .filter(~F.col("in_majority"))
        .select(
            "replica",
            "node.archive",
            "node.offset",
            F.coalesce(expected.length, "length").alias("length"),
            F.coalesce(expected.record_id, "record_id").alias("record_id"),
            finding.alias("finding"),
            digest.alias("found_sha256"),
            expected.digest.alias("expected_sha256"),
        )
    )


def audit_replicas(archives: DataFrame) -> DataFrame:
    """Build Merkle trees from (replica, archive, content) rows and run :func:`find_corrupt_records`."""
    return find_corrupt_records(build_merkle_trees(archives))


def audit_folders(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Run :func:`find_corrupt_records` on the replica folders, including empty ones."""
    return find_corrupt_records(
        build_merkle_trees_from_folders(spark, folders), folders
    )
