"""Tests for chat deduplication and formatting. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest

from tests.llm.support import assert_rows_equal, read_table_rows
from tillsight.llm.queries import training_chats


def render_chatml(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def reference_format_chats(turns) -> list[tuple[int, int, str]]:
    chats = defaultdict(tuple)
    for conv_id, _, role, text in sorted(turns):
        chats[conv_id] += ((role, text),)
    return [
        (min(ids), len(ids), render_chatml(chat))
        for chat in set(chats.values())
        if not any(
            other != chat and other[: len(chat)] == chat for other in chats.values()
        )
        for ids in [[conv_id for conv_id, other in chats.items() if other == chat]]
    ]


def test_query_matches_pairwise_reference(spark, medium_dir):
    turns = read_table_rows(
        medium_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    result = training_chats(spark, medium_dir).select("conv_id", "copies", "text")
    assert_rows_equal(result, reference_format_chats(turns))
