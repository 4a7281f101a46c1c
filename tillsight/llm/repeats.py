"""Exact substring deduplication using a suffix ordering built by prefix-free parsing.

Suffixes with a common prefix of ``min_bytes`` are adjacent in the corpus's suffix array. The array
is needed only to that depth, and only around such matches, so it is refined in stages and never
materialized (see :mod:`tillsight.llm.prefix_free` for terminology):

1. Parse texts into phrases and sort the parse suffixes by phrase hash. A suffix with unique
   leading phrases cannot start a repeat, and one that matches another on all phrases is fully
   duplicated. This step shuffles no text, however repetitive the corpus is.
2. Distinct suffixes with the same leading phrases lie at the edges of repeats. Fetch the bytes of
   their outer phrases and shuffle them into buckets by stem. Split oversized buckets by extending
   the stem.
3. Within each bucket, combine the dictionary and parse suffix orders into the corpus suffix order,
   then compare adjacent suffixes to find the exact byte offsets of the edges.

Phrases and stems are compared by hashes of at least 64 bits; edges are compared byte for byte.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.llm.batches import (
    Batches,
    Columns,
    iter_chunks,
    map_batches,
    to_utf8_bytes,
)
from tillsight.llm.joins import with_row_key, lookup, row_key
from tillsight.llm.prefix_free import ParseParams, parse_texts, find_repeated_tails
from tillsight.llm.spans import total_span_length, merge_spans, coalesce_spans
from tillsight.sources.scratch import stage

MIN_BYTES = 400
MAX_BUCKET_ROWS = 20_000

_ROWS_PER_SALT = 3
_SPLIT_FANOUT = 4


def _assign_salts(hashes: np.ndarray) -> np.ndarray:
    """Assign salt 0 to a chunk's first ``_ROWS_PER_SALT`` rows per hash, 1 to the next, and so on.

    Rows are compared only within a salt, so a hot key sends few rows per chunk to any one task.
    A salt above 0 already implies that the hash is duplicated, with no comparison needed.
    """
    order = np.argsort(hashes)
    ranks = np.empty(len(hashes), np.int32)
    ranks[order] = np.arange(len(hashes)) - np.searchsorted(
        hashes[order], hashes[order]
    )
    return ranks // _ROWS_PER_SALT


def _parse_suffixes(docs: DataFrame, params: ParseParams) -> DataFrame:
    """Return the parse suffixes whose leading phrases occur more than once.

    ``ties`` flags suffixes that match another on all phrases. ``edge`` flags those that may share
    their lead hash with a different suffix; exact duplicates are represented by the first one.
    """

    def parse_partition(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_chunks(batches):
            text_idx, *columns = suffixes = parse_texts(chunk["text"], params)
            keys = chunk["key"].take(text_idx).flatten()
            yield *keys, *columns, _assign_salts(suffixes.lead), _assign_salts(
                suffixes.context
            )

    texts = docs.select(row_key(), to_utf8_bytes()).filter(
        F.length("text") >= params.min_bytes
    )
    suffix_schema = StructType.fromDDL(
        "cut int, gap int, reach int, lead long, context long, lead_lane int, context_lane int"
    )
    lead_window = Window.partitionBy("lead", "lead_lane")
    context_window = Window.partitionBy("context", "lead", "context_lane")
    lead_count = F.count("*").over(lead_window)
    context_count = F.count("*").over(context_window)
    may_span_salts = (F.col("lead_lane") > 0) | (lead_count >= _ROWS_PER_SALT)
    contexts_differ = F.min("context").over(lead_window) != F.max("context").over(
        lead_window
    )
    is_first = (
        F.row_number().over(context_window.orderBy("doc_id", "text_hash", "cut")) == 1
    )
    return (
        map_batches(
            texts,
            parse_partition,
            StructType([*texts.schema["key"].dataType, *suffix_schema]),
        )
        .withColumns(
            {
                "shared": may_span_salts | (lead_count > 1),
                "varied": may_span_salts | contexts_differ,
            }
        )
        .filter("shared")
        .select(
            F.struct("doc_id", "text_hash").alias("key"),
            "cut",
            "gap",
            "reach",
            ((F.col("context_lane") > 0) | (context_count > 1)).alias("ties"),
            (F.col("varied") & (F.col("context_lane") == 0) & is_first).alias("edge"),
        )
    )


def _slice_bytes(column: str, start: Column, length: Column | int) -> Column:
    return F.substring(column, start + 1, length)


def _digest(*parts: Column) -> Column:
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16)


def _build_edge_rows(
    docs: DataFrame, edges: DataFrame, params: ParseParams
) -> DataFrame:
    """Return each edge suffix with a digest of its stem and the bytes on either side of it."""
    base = params.max_gap + 1
    packed_offsets = F.collect_set(
        F.col("cut").cast("long") * base + F.col("gap")
    ).alias("places")
    texts = docs.select(row_key(), to_utf8_bytes())
    cut = F.floor(F.col("place") / base).cast("int")
    gap = (F.col("place") % base).cast("int")
    return (
        lookup(texts, edges.groupBy("key").agg(packed_offsets), "key", "inner")
        .select("key", "text", F.explode("places").alias("place"))
        .select(
            "key",
            cut.alias("cut"),
            F.lit(params.max_gap).alias("slack"),
            _digest(_slice_bytes("text", cut, params.stem)).alias("bucket"),
            _slice_bytes("text", cut - gap, gap).alias("before"),
            _slice_bytes("text", cut + params.stem, params.max_gap).alias("after"),
        )
    )


def _extend_stems(edge_rows: DataFrame) -> DataFrame:
    """Split each row into ranges of tail lengths. A narrower range shares a longer stem."""
    slack = F.col("slack")
    min_tail_len = F.col("shortest")
    before_len = F.length("before")
    step = F.floor(slack / _SPLIT_FANOUT).cast("int") + 1
    new_slack = F.least(step - 1, slack - min_tail_len)
    right_extension = slack - min_tail_len - new_slack
    new_before_len = F.least(new_slack, before_len - min_tail_len)
    stem_parts = (
        F.col("bucket"),
        F.format_string("%d:", min_tail_len).cast("binary"),
        _slice_bytes("before", before_len - min_tail_len, min_tail_len),
        _slice_bytes("after", F.lit(0), right_extension),
    )
    return (
        edge_rows.withColumn("shortest", F.explode(F.sequence(F.lit(0), slack, step)))
        .filter((min_tail_len <= before_len) & (right_extension <= F.length("after")))
        .select(
            "key",
            (F.col("cut") - min_tail_len).alias("cut"),
            new_slack.alias("slack"),
            _digest(*stem_parts).alias("bucket"),
            _slice_bytes(
                "before", before_len - min_tail_len - new_before_len, new_before_len
            ).alias("before"),
            _slice_bytes("after", right_extension, new_slack).alias("after"),
        )
    )


def _rebatch_by_bucket(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by bucket so that no bucket spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_bucket_start = pc.index(combined["bucket"], combined["bucket"][-1]).as_py()
        if last_bucket_start:
            yield combined.slice(0, last_bucket_start)
        pending = [combined.slice(last_bucket_start)]
    yield from pending


def _find_ranges_in_buckets(edge_rows: DataFrame, params: ParseParams) -> DataFrame:
    def find_ranges(batches: Batches) -> Iterator[Columns]:
        for batch in _rebatch_by_bucket(batches):
            shortest, longest = find_repeated_tails(
                batch["bucket"].dictionary_encode().indices.to_numpy(),
                batch["before"].to_pylist(),
                batch["after"].to_pylist(),
                batch["slack"].to_numpy(),
            )
            matches = np.flatnonzero(longest >= 0)
            cut = batch["cut"].to_numpy()
            start = cut - longest
            end = cut - shortest + params.min_bytes
            yield batch["key"].take(matches), start[matches], end[matches]

    schema = (
        StructType([edge_rows.schema["key"]])
        .add("start", "integer")
        .add("end", "integer")
    )
    return map_batches(
        edge_rows.repartition("bucket").sortWithinPartitions("bucket"),
        find_ranges,
        schema,
    )


def _find_edge_ranges(
    edge_rows: DataFrame, params: ParseParams, max_bucket_rows: int
) -> list[DataFrame]:
    """Resolve edge rows to duplicated byte ranges (key, start, end).

    Oversized buckets are split until each part fits the limit or contains only identical rows,
    which are fully duplicated. This terminates because a bucket's rows cannot differ at zero slack.
    """
    small_buckets, ranges = [], []
    row_hash = F.xxhash64(F.length("before"), "before", "after")
    start = F.col("cut") - F.length("before")
    end = F.col("cut") + params.min_bytes - F.col("slack") + F.length("after")
    while not (edge_rows := stage(edge_rows, compression="zstd")).isEmpty():
        oversized_buckets = (
            edge_rows.groupBy("bucket")
            .agg(
                F.count("*").alias("size"),
                (F.min(row_hash) == F.max(row_hash)).alias("uniform"),
            )
            .filter(F.col("size") > max_bucket_rows)
        )
        with_stats = lookup(edge_rows, oversized_buckets, "bucket", spread_by="key")
        small_buckets.append(
            with_stats.filter(F.col("size").isNull()).select(*edge_rows.columns)
        )
        ranges.append(
            with_stats.filter("uniform").select(
                "key", start.alias("start"), end.alias("end")
            )
        )
        edge_rows = _extend_stems(with_stats.filter(~F.col("uniform")))
    if small_buckets:
        ranges.append(
            _find_ranges_in_buckets(
                reduce(DataFrame.unionByName, small_buckets), params
            )
        )
    return ranges


def _find_repeated_spans(
    docs: DataFrame, min_bytes: int, max_bucket_rows: int
) -> DataFrame:
    """Return (key, spans) for each document that contains duplicated bytes."""
    if max_bucket_rows < 1:
        raise ValueError("a bucket must hold at least one row")
    params = ParseParams(min_bytes)
    suffixes = stage(_parse_suffixes(docs, params))
    cut = F.col("cut")
    interior_ranges = suffixes.filter("ties").select(
        "key", (cut - F.col("gap")).alias("start"), (cut + F.col("reach")).alias("end")
    )
    edge_rows = _build_edge_rows(docs, suffixes.filter("edge"), params)
    edge_ranges = _find_edge_ranges(edge_rows, params, max_bucket_rows)
    return merge_spans(reduce(DataFrame.unionByName, edge_ranges, interior_ranges))


def _text_outside_spans() -> Column:
    """Concatenate the bytes of ``text`` that fall outside ``spans`` into a string."""
    starts = F.array_prepend(F.col("spans")["end"], 0)
    ends = F.array_append(F.col("spans")["start"], F.length("text"))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: _slice_bytes("text", start, end - start).cast("string"),
    )
    return F.array_join(segments, "")


def find_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, max_bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, ``spans``, ``n_removed`` and ``kept`` bytes.

    Spans are the maximal UTF-8 byte ranges covered by substrings of ``min_bytes`` that also occur
    at another position, in the same document or a different one. All occurrences are covered,
    including the first, and none crosses a document boundary. ``max_bucket_rows`` bounds per-task
    memory and does not affect the result.

    Null text is treated as empty, and long texts are never truncated. Null ids are treated like
    any other id, and duplicate rows count as repeats of each other. Other columns are ignored,
    and empty input produces empty output.
    """
    spans = _find_repeated_spans(docs, min_bytes, max_bucket_rows)
    return (
        lookup(docs.select(row_key(), to_utf8_bytes()), spans, "key")
        .withColumn("spans", coalesce_spans())
        .select(
            "key.doc_id",
            F.length("text").cast("long").alias("n_bytes"),
            "spans",
            total_span_length().alias("n_removed"),
            _text_outside_spans().cast("binary").alias("kept"),
        )
    )


def _align_to_char_boundary(position: Column, direction: int) -> Column:
    """Move a position in ``text`` past up to three UTF-8 continuation bytes."""

    def step(pos: Column, _: Column) -> Column:
        return F.when(
            _slice_bytes("text", pos, 1).between(b"\x80", b"\xbf"), pos + direction
        ).otherwise(pos)

    return F.aggregate(F.lit([1, 2, 3]), position, step)


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, max_bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from each document, preserving all columns.

    Partially covered characters are removed entirely so the text stays valid UTF-8. Fully
    duplicated documents are dropped. Documents with no repeats are unchanged, even if null or empty.
    """

    def align_span(span: Column) -> Column:
        start = _align_to_char_boundary(span.start, -1)
        end = _align_to_char_boundary(span.end, 1)
        return F.struct(start.alias("start"), end.alias("end"))

    has_no_repeats = F.col("spans").isNull()
    remaining_text = F.when(has_no_repeats, F.col("row.text")).otherwise(
        _text_outside_spans()
    )
    return (
        lookup(
            with_row_key(docs),
            _find_repeated_spans(docs, min_bytes, max_bucket_rows),
            "key",
        )
        .withColumn("text", F.col("row.text").cast("binary"))
        .withColumn("spans", F.transform("spans", align_span))
        # explode() blocks predicate pushdown, so the filter below does not recompute the text.
        .select("row", "spans", F.explode(F.array(remaining_text)).alias("remaining"))
        .filter(has_no_repeats | (F.col("remaining") != ""))
        .select(F.col("row").withField("text", F.col("remaining")).alias("row"))
        .select("row.*")
    )
