"""Two hashed bag-of-n-grams models, one for trusted text and one for the raw corpus.

A token is a case-sensitive run of letters and digits (any non-ASCII character counts as a letter)
or a run of punctuation. A token equal to the previous one is replaced with a sentinel, so
consecutive repeats form one common feature instead of many rare ones. The features are token
unigrams and bigrams.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import (
    Batches,
    Columns,
    iter_chunks,
    concat_text_bytes,
    map_batches,
    to_utf8_bytes,
)

BUCKETS = 1 << 16
PSEUDO_COUNT = 10.0
MAX_LABELLED = 100_000

_SPACE, _WORD, _PUNCTUATION = range(3)
_BYTE_CLASSES = np.array(
    [
        (
            _SPACE
            if byte.isspace()
            else _WORD if byte.isalnum() or byte >= b"\x80" else _PUNCTUATION
        )
        for byte in (bytes([value]) for value in range(256))
    ],
    np.uint8,
)
_REPEAT_TOKEN_HASH = 1


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


# Tabulation hashing: a token's hash sums one random value per (byte, position). Positions wrap around.
_NUM_POSITIONS = 32
_BYTE_POSITION_HASHES = _mix64(np.arange(1, 256 * _NUM_POSITIONS + 1, dtype=np.uint64))


class Tokens(NamedTuple):
    """A tokenized batch: the number of texts, and each token's text index and hash, in order."""

    texts: int
    owners: np.ndarray
    hashes: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Split non-null texts into tokens and hash them."""
    data, offsets = concat_text_bytes(texts)
    byte_classes = _BYTE_CLASSES[data]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    positions = np.arange(len(data)).astype(np.uint16)
    positions -= np.repeat(starts.astype(np.uint16), np.diff(boundaries))
    hashes = np.add.reduceat(
        _BYTE_POSITION_HASHES[(positions & (_NUM_POSITIONS - 1)) << 8 | data], starts
    )
    is_token = byte_classes[starts] != _SPACE
    tokens_per_text = np.diff(np.searchsorted(starts[is_token], offsets))
    text_idx = np.repeat(np.arange(len(texts)), tokens_per_text)
    hashes = hashes[is_token]
    hashes[1:][
        (text_idx[1:] == text_idx[:-1]) & (hashes[1:] == hashes[:-1])
    ] = _REPEAT_TOKEN_HASH
    return Tokens(len(texts), text_idx, hashes)


def hash_ngrams(tokens: Tokens, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every n-gram."""
    text_idx = tokens.owners
    same_text = text_idx[1:] == text_idx[:-1]
    unigrams = _mix64(tokens.hashes)
    bigrams = _mix64(unigrams[:-1] + tokens.hashes[1:])[same_text]
    hashes = np.concatenate([unigrams, bigrams])
    return np.concatenate([text_idx, text_idx[1:][same_text]]), (
        hashes % num_buckets
    ).astype(np.int64)


@dataclass(frozen=True)
class LikelihoodRatio:
    """Per-bucket log probability ratios of the target model to the raw model."""

    log_ratios: np.ndarray

    def score(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's n-gram count and log-likelihood ratio."""
        text_idx, buckets = hash_ngrams(tokens, len(self.log_ratios))
        totals = np.bincount(text_idx, self.log_ratios[buckets], tokens.texts).astype(
            np.float64
        )
        return np.bincount(text_idx, minlength=tokens.texts), totals


def _bucket_counts(docs: DataFrame, num_buckets: int) -> np.ndarray:
    """Count n-grams per bucket. Map-side aggregation limits each task to one row per bucket."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(num_buckets, np.int64)
        for chunk in iter_chunks(batches):
            _, buckets = hash_ngrams(tokenize(chunk["text"]), num_buckets)
            counts += np.bincount(buckets, minlength=num_buckets)
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_batches(
        docs.select(to_utf8_bytes()), count_partition, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(num_buckets)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def fit_ratio(
    target: DataFrame, raw: DataFrame, num_buckets: int = BUCKETS
) -> LikelihoodRatio:
    """Fit the target and raw multinomial models on all n-grams and return their ratio.

    Both are smoothed with the uniform distribution using the same weight, equivalent to adding
    ``PSEUDO_COUNT`` observations per bucket to the target. Sparse buckets therefore have a ratio
    near 1, and an empty target gives every text a log ratio of 0.
    """
    target_counts = _bucket_counts(target, num_buckets)
    raw_counts = _bucket_counts(raw, num_buckets)
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    return LikelihoodRatio(
        np.log((target_counts + PSEUDO_COUNT) / (expected_counts + PSEUDO_COUNT))
    )


def _filter_by_label(
    docs: DataFrame, labels: DataFrame, toxicity_filter: Column, max_ids: int
) -> DataFrame:
    ids = (
        labels.filter((F.col("quality") == 1) & toxicity_filter)
        .select("doc_id")
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_ids)
    )
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi")


def select_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_LABELLED
) -> DataFrame:
    """Select documents labelled ``quality`` 1 and not ``toxic`` 1.

    Labels with a null quality or id are ignored. At most ``max_documents`` ids are sampled, by
    smallest hash. This bounds the broadcast used to filter the corpus without a shuffle.
    """
    return _filter_by_label(docs, labels, ~F.col("toxic").eqNullSafe(1), max_documents)


def select_toxic_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_LABELLED
) -> DataFrame:
    """Like :func:`select_trusted_documents`, but for labels with ``quality`` 1 and ``toxic`` 1.

    This controls for writing quality, so the two sets differ only in toxicity.
    """
    return _filter_by_label(docs, labels, F.col("toxic") == 1, max_documents)
