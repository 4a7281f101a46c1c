"""Near-duplicate document detection using SimHash and a ball-hashing similarity join.

Two fingerprints are within Hamming distance r only if some variant lies within ceil(r / 2) bits of
both. Each distinct fingerprint therefore emits all variants in that Hamming ball, and a shuffle on
the variant co-locates the candidates. Exact duplicates share a fingerprint and are expanded only
once, so the number of rows per variant is bounded by the ball size: 65 at a distance of 2.
"""

import math
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.batches import Columns, map_texts, to_utf8_bytes
from tillsight.llm.components import component_roots
from tillsight.llm.joins import with_row_key, lookup, row_key
from tillsight.sources.scratch import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_VARIANTS_PER_TASK = 1 << 21


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8)).reshape(-1, _BITS).sum(0, np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _bit_flip_masks(radius: int) -> list[int]:
    """Return every signed 64-bit mask with at most ``radius`` bits set."""
    bits = [*(1 << position for position in range(_BITS - 1)), -(1 << (_BITS - 1))]
    return [
        sum(subset) for size in range(radius + 1) for subset in combinations(bits, size)
    ]


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return verified edges (fingerprint, hub) connecting all fingerprints within ``max_distance``.

    Expects distinct fingerprints. Those that share a variant link only to the one nearest to it
    (the hub), rather than pairwise. Connectivity is preserved: the hub is at least as near to a
    matching pair's midpoint as either member, so it is within the distance of both.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("ball hashing suits distances from 0 to 4 bits")
    masks = np.array(_bit_flip_masks((max_distance + 1) // 2), np.int64)
    # Size partitions by the exploded output; Spark would size them by the input fingerprints.
    n_partitions = max(
        math.ceil(fingerprints.count() * len(masks) / _VARIANTS_PER_TASK), 1
    )
    variant, flip = F.col("variant"), F.col("flip")
    variant_window = Window.partitionBy("variant").orderBy(F.bit_count(flip), flip)
    hub_flip = F.first(flip).over(
        variant_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        fingerprints.repartition(n_partitions, F.xxhash64("fingerprint"))
        .select("fingerprint", F.explode(F.lit(masks)).alias("flip"))
        .select(F.col("fingerprint").bitwiseXOR(flip).alias("variant"), flip)
        .select(
            variant.bitwiseXOR(flip).alias("fingerprint"),
            variant.bitwiseXOR(hub_flip).alias("hub"),
        )
        .filter(
            F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("hub"))).between(
                1, max_distance
            )
        )
        .distinct()
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's key, fingerprint and ``root``, its component's minimum fingerprint."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> Columns:
        return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    fingerprints = stage(
        map_texts(
            docs.select(row_key(), to_utf8_bytes()),
            compute_fingerprints,
            "fingerprint long",
        )
    )
    edges = link_similar_fingerprints(
        fingerprints.select("fingerprint").distinct(), max_distance
    )
    roots = component_roots(edges).withColumnRenamed("node", "fingerprint")
    with_roots = lookup(fingerprints, roots, "fingerprint", spread_by="key")
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document with its doc_id, :func:`fingerprint` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits; the
    component id is the smallest doc_id in the connected component. Null, empty and blank texts
    have fingerprint 0 and are linked as usual; long texts are never truncated. Rows with a null id
    are also linked, but a component id is null only if all its members' ids are. Duplicate rows
    are preserved. Other columns are ignored; empty input returns no rows.
    """
    assignments = _assign_components(docs, shingle_words, max_distance)
    duplicate_groups = (
        assignments.groupBy("root")
        .agg(F.min("key.doc_id").alias("first_id"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
        .drop("members")
    )
    return lookup(assignments, duplicate_groups, "root", spread_by="key").select(
        "key.doc_id",
        "fingerprint",
        F.coalesce("first_id", "key.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with null ids ordered last. Ties are broken by a hash of
    the text, and then arbitrarily among duplicate rows.
    """
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    assignments = _assign_components(docs, shingle_words, max_distance)
    key_counts = assignments.groupBy("root", "key").agg(F.count("*").alias("copies"))
    duplicate_groups = (
        assignments.groupBy("root")
        .agg(F.min(sort_key)["key"].alias("survivor"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    is_survivor = F.col("key") == F.col("survivor")
    dedup_flags = (
        lookup(key_counts, duplicate_groups, "root", "inner", spread_by="key")
        .filter(~is_survivor | (F.col("copies") > 1))
        .select("key", is_survivor.alias("stays_once"))
    )
    flagged = lookup(with_row_key(docs), dedup_flags, "key")
    deduplicated = flagged.filter("stays_once").dropDuplicates(["key"])
    return (
        flagged.filter(F.col("stays_once").isNull())
        .unionByName(deduplicated)
        .select("row.*")
    )
