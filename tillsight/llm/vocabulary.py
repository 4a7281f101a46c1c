"""Detection of out-of-vocabulary (OOV) tokens that fall outside a target model's support.

With feature hashing, a token is masked by the harmless tokens it collides with, so fluent text is
barely penalised for a few insults or spam words. A token is *foreign* if it never occurs in the
target but is too frequent in the corpus for that to be chance. This excludes words that are merely
rare and words from a single heavily duplicated text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import (
    Batches,
    Columns,
    iter_chunks,
    map_batches,
    to_utf8_bytes,
)
from tillsight.llm.joins import lookup
from tillsight.llm.ngram_model import Tokens, tokenize

# A token expected in this many documents of a random sample is absent by chance 1 time in 22,000.
MIN_EXPECTED_DOCUMENTS = 10
# Minimum distinct hash buckets (of 64) for the preceding token, since duplicate texts share one.
MIN_CONTEXTS = 16

# The high bits of a token's hash select a 64-bit bitmap word; the low bits select a bit within it.
_WORD_INDEX_BITS = 20
_LOW_BITS_MASK = np.uint64(63)


def _bitmap_positions(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (hashes >> (64 - _WORD_INDEX_BITS)).astype(np.int64), np.uint64(1) << (
        hashes & _LOW_BITS_MASK
    )


def build_vocabulary_bitmap(docs: DataFrame) -> np.ndarray:
    """Build an 8 MiB bitmap of the texts' tokens, allowing false positives but no false negatives."""

    def build_partial_bitmap(batches: Batches) -> Iterator[Columns]:
        bitmap = np.zeros(1 << _WORD_INDEX_BITS, np.uint64)
        for chunk in iter_chunks(batches):
            np.bitwise_or.at(bitmap, *_bitmap_positions(tokenize(chunk["text"]).hashes))
        yield np.flatnonzero(bitmap), bitmap[bitmap > 0].view(np.int64)

    partial_bitmaps = map_batches(
        docs.select(to_utf8_bytes()), build_partial_bitmap, "cell long, bits long"
    )
    merged = (
        partial_bitmaps.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    vocabulary = np.zeros(1 << _WORD_INDEX_BITS, np.int64)
    vocabulary[merged["cell"].to_numpy()] = merged["bits"].to_numpy()
    return vocabulary.view(np.uint64)


def find_unknown_tokens(tokens: Tokens, vocabulary: np.ndarray) -> pa.ListArray:
    """Return the distinct out-of-vocabulary token hashes of each text.

    To encode context, the low six bits of each hash are replaced with those of the token preceding
    its first occurrence.
    """
    text_indices = tokens.owners
    hashes = tokens.hashes
    word_indices, bit_masks = _bitmap_positions(hashes)
    oov_indices = np.flatnonzero(vocabulary[word_indices] & bit_masks == 0)
    _, first_indices = np.unique(
        hashes[oov_indices] + text_indices[oov_indices].astype(np.uint64),
        return_index=True,
    )
    oov_indices = oov_indices[np.sort(first_indices)]
    has_previous = (oov_indices > 0) & (
        text_indices[oov_indices - 1] == text_indices[oov_indices]
    )
    occurrences = (
        hashes[oov_indices] & ~_LOW_BITS_MASK
        | (hashes[oov_indices - 1] & _LOW_BITS_MASK) * has_previous
    )
    offsets = np.searchsorted(text_indices[oov_indices], np.arange(tokens.texts + 1))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), occurrences.view(np.int64)
    )


def count_foreign_tokens(docs: DataFrame, target_share: float) -> DataFrame:
    """Replace the ``unknown`` column with ``n_foreign``, the foreign token count per ``key``.

    ``target_share`` is the target's document count divided by that of ``docs``.
    """
    occurrences = docs.select("key", F.explode("unknown").alias("sighting")).selectExpr(
        "key", "sighting >> 6 AS token", "1L << int(sighting & 63) AS context"
    )
    is_frequent = F.count("*") * target_share >= MIN_EXPECTED_DOCUMENTS
    has_enough_contexts = F.bit_count(F.bit_or("context")) >= MIN_CONTEXTS
    token_flags = occurrences.groupBy("token").agg(
        (is_frequent & has_enough_contexts).alias("is_foreign")
    )
    counts = (
        lookup(
            occurrences,
            token_flags.filter("is_foreign").select("token"),
            "token",
            "inner",
            "key",
        )
        .groupBy("key")
        .agg(F.count_distinct("token").alias("n_foreign"))
    )
    return lookup(docs.drop("unknown"), counts, "key").fillna({"n_foreign": 0})
