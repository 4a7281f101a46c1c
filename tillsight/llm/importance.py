"""Select documents by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

A document's weight is the ratio of its likelihoods under the target and raw corpus models. Adding
Gumbel noise to the log weights and taking the top k samples k documents without replacement, in
proportion to their weights. A document with a token that is foreign to the target (see
:mod:`tillsight.llm.vocabulary`) has zero target likelihood and is never sampled. Documents that are
far more likely under the negative-class model are also excluded (see :mod:`tillsight.llm.markers`).
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import Columns, map_texts, to_utf8_bytes
from tillsight.llm.joins import row_key, drop_rejected
from tillsight.llm.markers import fit_markers, negative_class_log_ratio
from tillsight.llm.ngram_model import fit_ratio, tokenize
from tillsight.llm.vocabulary import (
    count_foreign_tokens,
    find_unknown_tokens,
    build_vocabulary_bitmap,
)
from tillsight.operators.ranking import rows_at
from tillsight.sources.scratch import stage

# A document counts as similar to the target if its log weight is at least -TOLERANCE nats per n-gram.
TOLERANCE = 0.3
# Exclude documents more than about 150 times as likely under the negative class as under the target.
MAX_NEGATIVE_LOG_RATIO = 5.0


def gumbel_noise(seed: int, *key_cols: str) -> Column:
    """Return standard Gumbel noise derived from the seed and columns, so retries are deterministic."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 12) + 0.5
    ) / 2.0**52
    return -F.log(-F.log(uniform))


def _compute_importance_weights(
    docs: DataFrame, target: DataFrame, shunned: DataFrame | None
) -> DataFrame:
    """Return (key, n_ngrams, log_weight, shunned_log_ratio, n_foreign) without shuffling text."""
    target = stage(target.select("text"), compression="zstd")
    ratio_model = fit_ratio(target, docs)
    broadcast = docs.sparkSession.sparkContext.broadcast
    vocabulary = broadcast(build_vocabulary_bitmap(target))
    markers = broadcast(fit_markers(target, shunned))

    def score_batch(texts: pa.Array) -> Columns:
        tokens = tokenize(texts)
        unknown_tokens = find_unknown_tokens(tokens, vocabulary.value)
        return (
            *ratio_model.score(tokens),
            negative_class_log_ratio(tokens, markers.value),
            unknown_tokens,
        )

    schema = "n_ngrams long, log_weight double, shunned_log_ratio double, unknown array<long>"
    scored = stage(
        map_texts(docs.select(row_key(), to_utf8_bytes()), score_batch, schema)
    )
    return count_foreign_tokens(scored, target.count() / max(scored.count(), 1))


def _sample_gumbel_top_k(
    docs: DataFrame,
    target: DataFrame,
    k: int | None,
    seed: int,
    shunned: DataFrame | None,
) -> DataFrame:
    if k is not None and k < 0:
        raise ValueError("k must not be negative")
    priority = F.col("log_weight") + gumbel_noise(seed, "key")
    scored = stage(
        _compute_importance_weights(docs, target, shunned).withColumn(
            "priority", priority
        )
    )

    is_eligible = (F.col("n_foreign") == 0) & (
        F.col("shunned_log_ratio") <= MAX_NEGATIVE_LOG_RATIO
    )
    is_similar = F.col("log_weight") >= -TOLERANCE * F.col("n_ngrams")
    n_eligible, n_similar = (
        scored.filter(is_eligible).agg(F.count("*"), F.count_if(is_similar)).first()
    )
    k = min(n_similar if k is None else k, n_eligible)
    if k == 0:
        return scored.withColumn("kept", F.lit(False))
    priorities = scored.filter(is_eligible).select("priority")
    cutoff_row = rows_at(priorities, ["priority"], [n_eligible - k], n_eligible)[
        n_eligible - k
    ]
    return scored.withColumn(
        "kept", is_eligible & (F.col("priority") >= cutoff_row.priority)
    )


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    k: int | None = None,
    seed: int = 42,
    shunned: DataFrame | None = None,
) -> DataFrame:
    """Score each document and flag the sampled ones.

    Returns doc_id, n_ngrams, n_foreign, shunned_log_ratio, log_weight, priority and ``kept``.

    ``target`` holds positive examples and ``shunned`` holds optional hard negatives. The k highest
    priorities are kept among eligible documents: those with no foreign tokens that are not
    classified as negative. By default, k is the number of eligible documents similar to the target
    (see ``TOLERANCE``), so a clean corpus is kept in full, as is any corpus if the target is empty.
    The k-th priority is computed exactly, without sorting the corpus or collecting the k rows.

    Null or empty text has no n-grams and a weight of 1; long text is never truncated. Null ids are
    processed normally. Duplicate rows each count towards k but share the same noise, so they are
    kept together, even at the cutoff. Other columns are ignored; empty input returns no rows.
    """
    score_cols = "n_ngrams", "n_foreign", "shunned_log_ratio", "log_weight", "priority"
    return _sample_gumbel_top_k(docs, target, k, seed, shunned).select(
        "key.doc_id", *score_cols, "kept"
    )


def keep_resampled(
    docs: DataFrame,
    target: DataFrame,
    k: int | None = None,
    seed: int = 42,
    shunned: DataFrame | None = None,
) -> DataFrame:
    """Return the documents that :func:`importance_resample` selects, preserving all columns."""
    return drop_rejected(
        docs,
        _sample_gumbel_top_k(docs, target, k, seed, shunned).filter(~F.col("kept")),
    )
