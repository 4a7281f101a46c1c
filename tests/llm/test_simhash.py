import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import assert_rows_equal, generate_text, read_table_rows
from tillsight.llm.queries import near_duplicates


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_near_duplicate_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_near_duplicates(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    return [
        (
            doc_id,
            fp,
            min(
                {
                    other_id
                    for other_id, other_fp in doc_fingerprints
                    if other_fp in components[fp]
                }
                - {None},
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]


def make_near_duplicates() -> list[tuple]:
    return [(i, generate_text(1, 1500) + " " + generate_text(i, i)) for i in range(12)]


def test_query_matches_pairwise_reference(spark, medium_dir):
    expected = reference_near_duplicates(
        read_table_rows(medium_dir, "documents", "doc_id", "text")
    )
    assert_rows_equal(
        near_duplicates(spark, medium_dir),
        [(doc_id, f"{fp:016x}", cluster_id) for doc_id, fp, cluster_id in expected],
    )
