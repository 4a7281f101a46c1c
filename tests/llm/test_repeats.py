import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import assert_rows_equal, read_table_rows
from tillsight.llm.prefix_free import ParseParams, find_trigger_starts
from tillsight.llm.queries import repeated_passages


def reference_find_repeats(rows, min_length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [hash(text[i : i + min_length]) for i in range(len(text) - min_length + 1)]
        for text in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    expected = []
    for (doc_id, _), text, doc_hashes in zip(rows, texts, window_hashes, strict=True):
        duplicate_mask = bytearray(len(text))
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        expected.append((doc_id, len(text), spans, sum(duplicate_mask), deduplicated))
    return expected


def generate_overlapping_texts(
    seed: int, min_length: int, alphabet: str
) -> list[tuple]:
    """Generate texts from random, periodic and shared segments near the minimum repeat length."""
    rng = random.Random(seed)

    def generate_noise(length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    source = generate_noise(5 * min_length)

    def generate_segment() -> str:
        length = min_length + rng.randint(-min_length // 2, min_length // 2)
        start = rng.randrange(4 * min_length)
        periodic = (generate_noise(rng.randint(1, 9)) * 2 * min_length)[:length]
        substrings = (
            source[start : start + n]
            for n in (length, length, min_length, min_length - 1)
        )
        return rng.choice(
            [
                generate_noise(length),
                generate_noise(3),
                periodic,
                source[:length],
                *substrings,
            ]
        )

    return [
        (i, "".join(generate_segment() for _ in range(rng.randint(0, 4))))
        for i in range(150)
    ]


@given(
    st.lists(st.sampled_from(b"ab\0"), min_size=40, max_size=120), st.integers(4, 40)
)
def test_triggers_are_context_independent_and_within_max_gap(text, min_length):
    params = ParseParams(min_length)
    data = np.array(text, np.uint8)
    starts = find_trigger_starts(data, params).tolist()
    offsets = range(len(data) - params.trigger + 1)
    isolated_starts = [
        i
        for i in offsets
        if len(find_trigger_starts(data[i : i + params.trigger], params))
    ]
    assert starts == isolated_starts
    assert np.diff([-1, *starts, len(offsets)]).max() <= params.max_gap


def test_query_matches_sliding_window_reference(spark, small_dir):
    reference_rows = reference_find_repeats(
        read_table_rows(small_dir, "documents", "doc_id", "text"), 400
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
            bool(spans),
        )
        for doc_id, n_bytes, spans, n_removed, deduplicated in reference_rows
    ]
    assert_rows_equal(repeated_passages(spark, small_dir), expected)
