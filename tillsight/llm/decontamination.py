"""Detect benchmark contamination with a prefix-filtered set join, without Python UDFs.

A *window* is a sequence of consecutive words from a benchmark item, or the whole item if shorter.
It is represented as a set of word shingles in ascending order of corpus frequency. A text that
contains a fraction t of n shingles must contain one of the first n - ceil(t n) + 1; for full
containment, that prefix is just the rarest shingle. Only its occurrences become candidates, which
avoids a many-to-many join on phrases common to many items and documents. Candidates that pass the
length and position filters are verified word by word.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.joins import lookup, row_key, drop_rejected
from tillsight.llm.spans import total_span_length, merge_spans, coalesce_spans
from tillsight.sources.scratch import stage

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
# Limits the broadcast size. The corpus is scanned once per block of this many benchmark shingles.
SHINGLES_PER_BLOCK = 4_000_000

# Matches runs of ASCII letters, digits and any non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words() -> Column:
    text = F.coalesce("text", F.lit(""))
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words")


def _explode_start_positions(length: Column) -> Column:
    """Generate one row per start index of a ``length``-word slice of ``words``."""
    max_start = F.size("words") - length
    return F.explode(F.when(max_start >= 0, F.sequence(F.lit(0), max_start)))


def _hash_shingle(start: Column, length: Column) -> Column:
    words = (
        F.when(length > i, F.get("words", start + i)) for i in range(SHINGLE_WORDS)
    )
    return F.xxhash64(*words).alias("shingle")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return (item_id, words, window) rows, where ``window`` is a digest of the words."""
    length = F.least(F.size("words"), F.lit(window_words))
    return (
        benchmark.select(F.col("item_id").cast("string"), _words())
        .filter(F.size("words") > 0)
        .withColumn("start", _explode_start_positions(length))
        .select("item_id", F.slice("words", F.col("start") + 1, length).alias("words"))
        .withColumn("window", F.unhex(F.sha2(F.array_join("words", " "), 256)))
    )


def _build_window_shingles(windows: DataFrame) -> DataFrame:
    """Explode each distinct window into shingles with their ``offset`` and ``length``."""
    return (
        windows.select("window", "words")
        .distinct()
        .withColumn("length", F.least(F.size("words"), F.lit(SHINGLE_WORDS)))
        .withColumn("offset", _explode_start_positions(F.col("length")))
        .select("*", _hash_shingle(F.col("offset"), F.col("length")))
    )


def _find_shingle_matches(
    docs: DataFrame, shingles: DataFrame, window_words: int
) -> DataFrame:
    """Find benchmark shingles in documents, with enough surrounding words to verify a window.

    Non-matching corpus shingles are filtered out map-side. Each block runs eagerly as a separate
    job, because a single plan would hold all the broadcasts in memory at once.
    """
    agg_exprs = F.sort_array(F.collect_set("length")), F.count_distinct("shingle")
    lengths, n_shingles = shingles.agg(*agg_exprs).first()
    context_radius = max(window_words - SHINGLE_WORDS, 0)
    position = F.col("position")
    length = F.col("length")
    context_start = F.greatest(position - context_radius, F.lit(0))
    doc_shingles = (
        docs.select(row_key(), _words())
        .withColumn("length", F.explode(F.lit(lengths).cast("array<int>")))
        .withColumn("position", _explode_start_positions(length))
        .select(
            "key",
            "position",
            _hash_shingle(position, length),
            F.size("words").alias("n_words"),
            context_start.alias("context_start"),
            F.slice("words", context_start + 1, length + 2 * context_radius).alias(
                "context"
            ),
        )
    )
    n_blocks = max(math.ceil(n_shingles / SHINGLES_PER_BLOCK), 1)

    def match_block(block: int) -> DataFrame:
        hashes = shingles.select("shingle").filter(
            F.pmod("shingle", F.lit(n_blocks)) == block
        )
        return stage(doc_shingles.join(F.broadcast(hashes.distinct()), "shingle"))

    return reduce(DataFrame.unionByName, map(match_block, range(n_blocks)))


def _select_rarest_shingles(shingles: DataFrame, matches: DataFrame) -> DataFrame:
    """Select each window's rarest shingle, dropping windows with a shingle absent from the corpus."""
    frequencies = matches.groupBy("shingle").agg(F.count("*").alias("frequency"))
    sort_key = F.struct(
        F.zeroifnull("frequency").alias("frequency"), "shingle", "offset", "words"
    )
    return (
        lookup(shingles, frequencies, "shingle", spread_by="window")
        .groupBy("window")
        .agg(F.min(sort_key).alias("rarest"))
        .filter(F.col("rarest.frequency") > 0)
        .select("window", "rarest.shingle", "rarest.offset", "rarest.words")
    )


def _find_window_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return all window matches (key, window, start, end) and the window-to-item mapping."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    windows = stage(_build_benchmark_windows(benchmark, window_words))
    shingles = stage(_build_window_shingles(windows))
    matches = _find_shingle_matches(docs, shingles, window_words)
    candidates = lookup(
        matches, _select_rarest_shingles(shingles, matches), "shingle", "inner", "key"
    )

    start = F.col("position") - F.col("offset")
    end = start + F.size("words")
    in_bounds = (start >= 0) & (end <= F.col("n_words"))
    context_offset = F.greatest(start - F.col("context_start"), F.lit(0))
    candidate_words = F.slice("context", context_offset + 1, end - start)
    verified = candidates.filter(in_bounds & (candidate_words == F.col("words")))
    return (
        verified.select("key", "window", start.alias("start"), end.alias("end")),
        windows.select("window", "item_id").distinct(),
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return one row per document with its window matches against ``benchmark`` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Returns doc_id, n_words, ``spans`` (the matched word ranges), ``n_hit`` (the number of words
    in those ranges), ``item_ids`` (sorted as strings) and ``contaminated``.

    Null or empty text has no words in either input; long text is never truncated. Null ids and
    duplicate documents are processed normally. Item ids are deduplicated, and items with a null id
    are matched but omitted from ``item_ids``. Ties in shingle frequency do not affect the result.
    Other columns are ignored; an empty benchmark flags no documents.
    """
    matches, window_items = _find_window_matches(docs, benchmark, window_words)
    matched_windows = matches.select("key", "window").distinct()
    matched_items = (
        lookup(matched_windows, window_items, "window", "inner", spread_by="key")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    n_words = F.zeroifnull(F.regexp_count("text", F.lit(_WORD_PATTERN))).cast("long")
    word_counts = docs.select(row_key(), n_words.alias("n_words"))
    return (
        lookup(word_counts, merge_spans(matches).join(matched_items, "key"), "key")
        .select(
            "key.doc_id",
            "n_words",
            coalesce_spans(),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
        .withColumns(
            {"n_hit": total_span_length(), "contaminated": F.size("spans") > 0}
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the documents that :func:`find_contamination` flags, preserving all columns."""
    matches, _ = _find_window_matches(docs, benchmark, window_words)
    return drop_rejected(docs, matches.select("key").distinct())
