"""Tests for the n-gram models, importance resampling and quality rules."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.support import assert_rows_equal, generate_text, read_table_rows
from tillsight.llm.importance import gumbel_noise, importance_resample
from tillsight.llm.ngram_model import (
    hash_ngrams,
    tokenize,
    select_toxic_documents,
    select_trusted_documents,
)
from tillsight.llm.quality_rules import evaluate_quality
from tillsight.llm.queries import quality_verdicts, read_table, resampled_documents

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]

CLEAN_DOCS = [(i, generate_text(i, 120)) for i in range(60)]
# Synthetic text, deliberately corrupted with symbols.
LOW_QUALITY_DOCS = [
    (i, generate_text(i, 120).replace(" ", "$$$ ")) for i in range(60, 70)
]


def reference_base_metrics(text: str | None) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeat_words = len(
        {i + j for i, t in enumerate(trigrams) if counts[t] > 1 for j in range(3)}
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


def get_ngram_buckets(*texts: str, n_buckets: int = 2**40) -> list[list[int]]:
    text_indices, bucket_ids = hash_ngrams(tokenize(pa.array(texts)), n_buckets)
    return [bucket_ids[text_indices == i].tolist() for i in range(len(texts))]


def test_ngrams_are_unigrams_and_bigrams_within_each_text():
    first, empty, second, reversed_word = get_ngram_buckets(
        "ab, cd", "", "cd\n ab", "ba"
    )
    assert (len(first), empty, len(second)) == (5, [], 3)
    assert second[:2] == [first[2], first[0]]
    assert second[2] not in first and reversed_word[0] not in first


def test_consecutive_repeats_share_buckets_regardless_of_token():
    first, second = get_ngram_buckets("a a a", "b b b")
    assert [x == y for x, y in zip(first, second, strict=True)] == [
        False,
        True,
        True,
        False,
        True,
    ]


def test_gumbel_sampling_is_proportional_to_weights(spark):
    higher_weight_sampled = F.log(F.lit(3.0)) + gumbel_noise(1, "id") > gumbel_noise(
        2, "id"
    )
    assert spark.range(40_000).filter(
        higher_weight_sampled
    ).count() / 40_000 == pytest.approx(0.75, abs=0.01)


def keep_rate_by_toxicity(resampled: DataFrame, labels: DataFrame) -> dict[int, float]:
    """Return the fraction of high-quality documents kept, grouped by the ``toxic`` label."""
    high_quality = resampled.join(labels.filter("quality = 1"), "doc_id")
    return dict(
        high_quality.groupBy("toxic").agg(F.avg(F.col("kept").cast("int"))).collect()
    )


@pytest.fixture(scope="module")
def kept_of_held_out_half(spark, large_dir) -> dict[int, float]:
    docs, labels = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    train_labels = labels.filter("doc_id % 2 = 0")
    trusted = select_trusted_documents(docs, train_labels)
    toxic = select_toxic_documents(docs, train_labels)
    resampled = importance_resample(docs, trusted, shunned=toxic)
    return keep_rate_by_toxicity(resampled, labels.filter("doc_id % 2 = 1"))


def test_keeps_held_out_clean_documents(kept_of_held_out_half):
    assert kept_of_held_out_half[0] >= 0.99


def test_filters_toxic_documents_with_half_of_labels(kept_of_held_out_half):
    assert kept_of_held_out_half[1] <= 0.15


def test_filters_toxic_documents_with_all_labels(spark, large_dir):
    labels = read_table(spark, large_dir, "labels")
    keep_rates = keep_rate_by_toxicity(resampled_documents(spark, large_dir), labels)
    assert keep_rates[0] >= 0.99 and keep_rates[1] <= 0.15


def test_resampling_and_quality_rules_match_held_out_labels(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    trusted = select_trusted_documents(docs, labels.filter("doc_id % 2 = 0"))
    held_out = labels.filter("doc_id % 2 = 1 and toxic = 0")
    rule_predictions = evaluate_quality(docs, trusted).filter("n_words >= 50")
    for predictions in (importance_resample(docs, trusted), rule_predictions):
        by_quality = predictions.join(held_out, "doc_id").groupBy("quality")
        keep_rates = dict(by_quality.agg(F.avg(F.col("kept").cast("int"))).collect())
        assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.1


def test_queries_evaluate_every_document(spark, small_dir):
    docs = read_table_rows(small_dir, "documents", "doc_id", "text")
    metrics = quality_verdicts(spark, small_dir).select("doc_id", *BASE_METRIC_COLUMNS)
    assert_rows_equal(
        metrics, [(doc_id, *reference_base_metrics(text)) for doc_id, text in docs]
    )
    assert_rows_equal(
        resampled_documents(spark, small_dir).select("doc_id"),
        [(doc_id,) for doc_id, _ in docs],
    )
