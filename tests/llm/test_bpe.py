import hashlib
import json
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import assert_rows_equal, generate_text, read_table_rows
from tillsight.llm.bpe import DEFAULT_TOKENIZER, Codec
from tillsight.llm.bpe_trie import MergeTable
from tillsight.llm.queries import token_digests

TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "'s",
    "'LL",
    "ing",
    "the",
]
TEXT_FRAGMENTS += list("aaeé!!.. \n\t\v\x1c\x85 ́Σİ7😀")


def read_tokenizer_json(name: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer_json())


@pytest.fixture(scope="module")
def codec() -> Codec:
    return Codec(read_tokenizer_json())


def reference_encode(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_encode_matches_reference_for_arbitrary_text(codec, library, texts):
    actual = codec.encode(pa.array([text.encode() for text in texts])).to_pylist()
    assert actual == [pack_token_ids(reference_encode(library, text)) for text in texts]


def test_encode_matches_reference_for_full_vocabulary_and_long_words(codec, library):
    tokens = sorted(token.removesuffix("</w>") for token in library.get_vocab())
    texts = [
        " ".join(tokens),
        "".join(filter(str.isalpha, tokens[::5])),
        "a" * 5001,
        "!" * 999,
    ]
    actual = codec.encode(pa.array([text.encode() for text in texts])).to_pylist()
    assert actual == [pack_token_ids(reference_encode(library, text)) for text in texts]


def test_encode_matches_reference_for_all_latin1_pairs(codec, library):
    characters = list(map(chr, range(256)))
    texts = [
        " ".join(f"a{first}{second}." for second in characters) for first in characters
    ]
    actual = codec.encode(pa.array([text.encode() for text in texts])).to_pylist()
    assert actual == [pack_token_ids(reference_encode(library, text)) for text in texts]


def test_cache_eviction_bounds_size_and_preserves_results(library, monkeypatch):
    monkeypatch.setattr("tillsight.llm.bpe._KNOWN_PIECES", 50)
    codec = Codec(read_tokenizer_json())
    for seed in range(20):
        text = f"{generate_text(seed, 30).title()}, {'x' * 40}."
        assert codec.encode(pa.array([text.encode()]))[0].as_py() == pack_token_ids(
            reference_encode(library, text)
        )
        assert len(codec._known) <= 50 + 34 and b"x" * 40 not in codec._known


def test_invalid_utf8_encodes_as_replacement_characters(codec, library):
    # Synthetic input with deliberately invalid UTF-8.
    invalid_utf8 = b"Caf\xe9, na\xc3 \xa9ve. \xff\xfe"
    expected = reference_encode(library, invalid_utf8.decode(errors="replace"))
    assert codec.encode(pa.array([invalid_utf8, b""])).to_pylist() == [
        pack_token_ids(expected),
        b"",
    ]


def test_shared_prefix_is_computed_once(monkeypatch):
    vocabulary = {"a": 0, "b": 1, "a$": 2, "b$": 3, "ab": 4, "abb$": 5}
    table = MergeTable(vocabulary, [("a", "b"), ("ab", "b$")], "ab", "$")
    calls, original = [], table._known_endings
    monkeypatch.setattr(
        table, "_known_endings", lambda *args: calls.append(1) or original(*args)
    )
    assert dict(table.encode(["ababa", "ababb"])) == {
        "ababa": [4, 4, 2],
        "ababb": [4, 5],
    }
    assert len(calls) == 6


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="end-of-word suffix"):
        Codec(read_tokenizer_json("byte_bpe_50k.json"))


def test_rejects_added_token_that_could_be_part_of_a_word():
    tokenizer_config = json.loads(read_tokenizer_json())
    tokenizer_config["added_tokens"][0]["content"] = "Stop!"
    with pytest.raises(ValueError, match="ordinary words"):
        Codec(json.dumps(tokenizer_config))


def test_query_matches_reference_tokenizer(spark, small_dir, library):
    expected = []
    for doc_id, text in read_table_rows(small_dir, "documents", "doc_id", "text"):
        ids = reference_encode(library, text)
        payloads = (
            pack_token_ids(ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(data).hexdigest() for data in payloads))
        )
    assert_rows_equal(token_digests(spark, small_dir), expected)
