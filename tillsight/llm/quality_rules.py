"""Deterministic document quality filtering using heuristic rules and an n-gram likelihood ratio."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import Columns, map_texts, to_utf8_bytes
from tillsight.llm.ngram_model import fit_ratio, tokenize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_LOG_RATIO = -0.3

_SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
_NOT_WORD_CHARACTERS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_ngrams long, log_ratio double"
)


def _count_repeated_trigram_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, trigrams), np.int64, len(trigrams)) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))


def _compute_base_metrics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _NOT_WORD_CHARACTERS)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_trigram_words(words),
    )


def evaluate_quality(
    docs: DataFrame, trusted: DataFrame, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return quality metrics and a pass/fail flag for each document, without shuffling any text.

    Words are split on ASCII whitespace. The metrics are ``n_words``; ``word_chars``, the code
    points in words; ``n_symbols``, the characters from ``#*$%&|<>``; ``n_dup_lines``, non-blank
    lines that duplicate an earlier line; and ``n_repeat_words``, the words covered by a trigram
    that occurs more than once in the text. ``base_failed`` flags texts that are too short or too
    repetitive.

    ``log_ratio`` is the log-likelihood ratio of the ``trusted`` texts to all of ``docs``, averaged
    over the text's ``n_ngrams``. ``kept`` is true if the document passes the base rules and its
    ``log_ratio`` is greater than or equal to ``min_log_ratio``.

    Null or empty texts score 0 on every metric and fail. Long texts are never truncated. Null ids
    and duplicate rows are evaluated normally. If there is no trusted text, only the base rules
    apply. Other columns are ignored, and empty input produces empty output.
    """
    model = fit_ratio(trusted, docs)

    def compute_metrics(texts: pa.Array) -> Columns:
        n_ngrams, total_log_ratio = model.score(tokenize(texts))
        base_metrics = zip(*map(_compute_base_metrics, texts.to_pylist()), strict=True)
        return [*base_metrics, n_ngrams, total_log_ratio / np.maximum(n_ngrams, 1)]

    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return map_texts(
        docs.select("doc_id", to_utf8_bytes()), compute_metrics, _METRICS_SCHEMA
    ).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("log_ratio") >= min_log_ratio),
        }
    )
