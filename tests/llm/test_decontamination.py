import hashlib
import random
import re
from collections import defaultdict

from tests.llm.support import (
    assert_rows_equal,
    read_table_rows,
)
from tillsight.llm.queries import benchmark_contamination

COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def split_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_find_contamination(rows, benchmark_items) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        words = split_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    expected = []
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= ids
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids - {None})),
                bool(hit_positions),
            )
        )
    return expected


def test_query_matches_sliding_window_reference(spark, medium_dir):
    reference_rows = reference_find_contamination(
        read_table_rows(medium_dir, "documents", "doc_id", "text"),
        read_table_rows(medium_dir, "benchmark", "item_id", "text"),
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, ids, contaminated in reference_rows
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(benchmark_contamination(spark, medium_dir), expected)
