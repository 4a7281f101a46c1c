"""A generative model of negative-class text that differs from the target in only a few words.

In fluent but abusive prose only about one word in fifty is abusive, so a ratio over all n-grams
dilutes the signal. This model therefore follows the target distribution except at *markers*: hashed
tokens that are far more frequent in negative examples than in the target. Each marker raises a
text's score and every other token lowers it slightly, so an isolated marker does not flag a long text.
"""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import (
    Batches,
    Columns,
    iter_chunks,
    map_batches,
    to_utf8_bytes,
)
from tillsight.llm.ngram_model import Tokens, tokenize

# Minimum ratio of a marker's frequency in the negative class to its frequency in the target.
MIN_LIFT = 10
# Minimum distinct contexts per marker (the preceding token, hashed into 64 classes). This excludes
# tokens that are frequent only because of duplicated text, where the context is always the same.
MIN_CONTEXTS = 4
# Additive smoothing for target counts, which keeps every ratio finite.
PSEUDO_COUNT = 0.5

_BUCKET_BITS = 20
_BUCKETS = 1 << _BUCKET_BITS


def _token_buckets(tokens: Tokens) -> np.ndarray:
    return (tokens.hashes >> (64 - _BUCKET_BITS)).astype(np.int64)


def _count_tokens(
    docs: DataFrame, bucket_mask: np.ndarray, min_contexts: int
) -> tuple[np.ndarray, int]:
    """Return counts for buckets in ``bucket_mask`` with enough contexts, and the total token count."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(_BUCKETS + 1, np.int64)
        context_masks = np.zeros(_BUCKETS + 1, np.uint64)
        for chunk in iter_chunks(batches):
            tokens = tokenize(chunk["text"])
            buckets = _token_buckets(tokens)
            has_previous = np.diff(tokens.owners, prepend=-1) == 0
            context_ids = (np.roll(tokens.hashes, 1) & np.uint64(63)) * has_previous
            buckets[~bucket_mask[buckets]] = _BUCKETS
            np.add.at(counts, buckets, 1)
            np.bitwise_or.at(context_masks, buckets, np.uint64(1) << context_ids)
        yield np.flatnonzero(counts), counts[counts > 0], context_masks[
            counts > 0
        ].view(np.int64)

    # Excluded tokens go into a trailing overflow bucket so they still count towards the total.
    has_enough_contexts = F.bit_count("contexts") >= min_contexts
    totals = (
        map_batches(
            docs.select(to_utf8_bytes()),
            count_partition,
            "bucket long, n long, contexts long",
        )
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"), F.bit_or("contexts").alias("contexts"))
        .select(
            F.when(has_enough_contexts, F.col("bucket"))
            .otherwise(_BUCKETS)
            .alias("bucket"),
            "n",
        )
        .toArrow()
    )
    counts = np.bincount(
        totals["bucket"].to_numpy(), totals["n"].to_numpy(), _BUCKETS + 1
    )
    return counts[:-1], int(counts.sum())


def fit_markers(target: DataFrame, negative: DataFrame | None) -> np.ndarray:
    """Return the log probability ratio of the negative class to the target for each token bucket.

    The array takes 8 MiB. It is all zeros if there are no markers or either input has no tokens.
    """
    if negative is None:
        return np.zeros(_BUCKETS)
    negative_counts, negative_total = _count_tokens(
        negative, np.ones(_BUCKETS, bool), MIN_CONTEXTS
    )
    target_counts, target_total = _count_tokens(target, negative_counts > 0, 0)
    p_negative = negative_counts / (negative_total + PSEUDO_COUNT)
    p_target = (target_counts + PSEUDO_COUNT) / (target_total + PSEUDO_COUNT)
    is_marker = p_negative >= MIN_LIFT * p_target
    default_log_ratio = math.log1p(-p_negative[is_marker].sum()) - math.log1p(
        -p_target[is_marker].sum()
    )
    log_ratios = np.full(_BUCKETS, default_log_ratio)
    log_ratios[is_marker] = np.log(p_negative[is_marker] / p_target[is_marker])
    return log_ratios


def negative_class_log_ratio(tokens: Tokens, log_ratios: np.ndarray) -> np.ndarray:
    """Return each text's log-likelihood ratio of the negative class to the target."""
    return np.bincount(
        tokens.owners, log_ratios[_token_buckets(tokens)], tokens.texts
    ).astype(np.float64)
