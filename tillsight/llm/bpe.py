"""Encode documents to BPE token IDs and decode them, without a shuffle.

The tokenizer is a ``tokenizers`` JSON file for byte-level BPE that uses an end-of-word suffix and
drops whitespace. Distinct runs of non-whitespace text are split into *pieces*. A plain run becomes
its letters and its trailing punctuation, so that "Word," and "word" share a piece. Any other run
stays whole and is pre-tokenized by ``tokenizers``. Words from pieces that miss the worker's cache
are batch-encoded in :mod:`tillsight.llm.bpe_trie`.
"""

import gc
import json
import os
import re
import string
import struct
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillsight.llm.batches import (
    Batches,
    Columns,
    concat_text_bytes,
    map_batches,
    map_texts,
    to_utf8_bytes,
)
from tillsight.llm.bpe_trie import MergeTable

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_CHUNK_BYTES = 2 << 20
# Per-worker token ID cache limits: entry count and bytes per piece (about 80 MB in total).
_KNOWN_PIECES = 600_000
_MAX_CACHED_PIECE_BYTES = 32

# Fast path: most runs are Latin-1 letters plus trailing punctuation and bypass the pre-tokenizer.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = ".,;:!?"
_PLAIN_RUN_PATTERN = f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
_PLAIN_WORD_PATTERN = re.compile(f"[{_LETTERS}]+")


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    data, offsets = concat_text_bytes(packed)
    return pa.ListArray.from_arrays((offsets // 4).astype(np.int32), data.view("<i4"))


@contextmanager
def _gc_disabled() -> Iterator[None]:
    """Temporarily disable garbage collection.

    Encoding allocates many small containers but no reference cycles, and scanning them takes an
    eighth of the encoding time.
    """
    was_enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_enabled:
            gc.enable()


class Codec:
    """Per-worker tokenizer. It does not add special tokens, truncate or pad."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        model = config["model"]
        added_tokens = config["added_tokens"]
        suffix = model.get("end_of_word_suffix")
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if (
            model["type"] != "BPE"
            or not suffix
            or any(model.get(name) for name in unsupported_options)
        ):
            raise ValueError(
                "the tokenizer must be plain BPE with an end-of-word suffix"
            )
        match_flags = ("single_word", "lstrip", "rstrip", "normalized")
        if any(token[name] for token in added_tokens for name in match_flags):
            raise ValueError(
                "added tokens must match the raw text, wherever they stand"
            )
        if any(
            not token["content"].strip(_LETTERS + _PUNCTUATION)
            for token in added_tokens
        ):
            raise ValueError("added tokens must not look like ordinary words")

        splitter_config = config | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        splitter = Tokenizer.from_str(json.dumps(splitter_config))
        self._normalize = (
            splitter.normalizer.normalize_str if splitter.normalizer else str
        )
        self._split = splitter.pre_tokenizer.pre_tokenize_str
        if self._library_words(" a \n ß") != ["a", "ÃŁ"]:
            raise ValueError("the tokenizer must be byte-level and drop white space")
        self._spelling = {
            ord(letter): "".join(self._library_words(letter)) for letter in _LETTERS
        }
        if self._library_words(_LETTERS + _PUNCTUATION) != [
            _LETTERS.translate(self._spelling),
            _PUNCTUATION,
        ]:
            raise ValueError(
                "the tokenizer must split runs of letters from runs of punctuation"
            )
        cases = (string.ascii_uppercase, string.ascii_lowercase)
        self._ignores_case = (
            len({case.translate(self._spelling) for case in cases}) == 1
        )

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = MergeTable(model["vocab"], merges, ByteLevel.alphabet(), suffix)
        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._added).items()
        }
        self._names = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        self._known: dict[bytes, bytes] = {}

    def _library_words(self, text: str) -> list[str]:
        return [word for word, _ in self._split(self._normalize(text))]

    def _words(self, piece: bytes) -> list[str | int]:
        """Pre-tokenize a piece into words, representing added tokens by their IDs."""
        text = piece.decode(errors="replace")
        if _PLAIN_WORD_PATTERN.fullmatch(text):
            return [text.translate(self._spelling)]
        words: list[str | int] = []
        for part in self._added_pattern.split(text):
            words += (
                [self._added[part]]
                if part in self._added
                else self._library_words(part)
            )
        return words

    def _pieces(self, runs: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Split each run into two pieces; the second is trailing punctuation or empty."""
        is_plain = pc.match_substring_regex(runs, _PLAIN_RUN_PATTERN)
        plain_runs = pc.if_else(is_plain, runs, "")
        letters = pc.ascii_rtrim(
            pc.ascii_lower(plain_runs) if self._ignores_case else plain_runs,
            _PUNCTUATION,
        )
        return pc.if_else(is_plain, letters, runs), pc.utf8_ltrim(plain_runs, _LETTERS)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        if len(self._known) > _KNOWN_PIECES:
            # Frequent pieces are cached early, so keep the older half and evict the rest.
            self._known = dict(islice(self._known.items(), _KNOWN_PIECES // 2))
        dict_encoded = pieces.cast(pa.binary()).dictionary_encode()
        unique_pieces = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._known.get, unique_pieces))
        cache_misses = {
            i: self._words(unique_pieces[i])
            for i, cached in enumerate(ids)
            if cached is None
        }
        word_to_ids = {
            token_id: _pack_token_ids([token_id]) for token_id in self._added.values()
        }
        for word, token_ids in self._merges.encode(
            set().union(*cache_misses.values()).difference(word_to_ids)
        ):
            word_to_ids[word] = _pack_token_ids(token_ids)
        for i, words in cache_misses.items():
            ids[i] = b"".join(map(word_to_ids.get, words))
            if len(unique_pieces[i]) <= _MAX_CACHED_PIECE_BYTES:
                self._known[unique_pieces[i]] = ids[i]
        return pa.array(ids, pa.binary()).take(dict_encoded.indices)

    @_gc_disabled()
    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to token IDs, packed as little-endian unsigned 32-bit integers."""
        runs = pc.ascii_split_whitespace(texts.cast(pa.string(), safe=False))
        dict_encoded = runs.flatten().dictionary_encode()
        encoded_pieces = map(self._encode_pieces, self._pieces(dict_encoded.dictionary))
        ids = pc.binary_join_element_wise(*encoded_pieces, b"").take(
            dict_encoded.indices
        )
        return pc.binary_join(pa.ListArray.from_arrays(runs.offsets, ids), b"")

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each row to space-separated token strings, skipping null and unknown IDs."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._names))
        )
        tokens = self._names.take(pc.if_else(in_range, flat_ids, None))
        valid_prefix_sum = np.append(
            0, np.cumsum(tokens.is_valid().to_numpy(zero_copy_only=False))
        )
        offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))
        rows = pa.ListArray.from_arrays(
            valid_prefix_sum[offsets].astype(np.int32), tokens.drop_null()
        )
        return pc.binary_join(rows, " ")


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> Codec:
    return Codec(definition)


def _broadcast_tokenizer(
    df: DataFrame, tokenizer_path: str | None
) -> Callable[[], Codec]:
    """Validate the tokenizer on the driver and broadcast it; each worker builds its codec once."""
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    definition = Path(path).read_text(encoding="utf-8")
    _get_codec(definition)
    broadcast_definition = df.sparkSession.sparkContext.broadcast(definition)
    return lambda: _get_codec(broadcast_definition.value)


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize documents, returning one row each with doc_id, n_tokens and ``token_ids``.

    The path defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``. Null, empty and blank texts
    have no tokens. Texts and words are never truncated, and a special token's string in a text is
    encoded as that token. Rows with null IDs and duplicate rows are encoded like any others.
    Other columns are ignored, and empty input returns no rows.
    """
    get_codec = _broadcast_tokenizer(docs, tokenizer_path)

    def encode(texts: pa.Array) -> Columns:
        ids = _unpack_token_ids(get_codec().encode(texts))
        return ids.value_lengths(), ids

    output_ddl = "n_tokens long, token_ids array<int>"
    return map_texts(
        docs.select("doc_id", to_utf8_bytes()), encode, output_ddl, _CHUNK_BYTES
    )


def decode_documents(
    encoded: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode (doc_id, token_ids) rows to (doc_id, decoded), joining token strings with spaces.

    End-of-word suffixes and special tokens are preserved. Null and unknown IDs are skipped, and a
    null list decodes to an empty string.
    """
    get_codec = _broadcast_tokenizer(encoded, tokenizer_path)

    def decode(batches: Batches):
        return (
            (batch["doc_id"], get_codec().decode(batch["token_ids"]))
            for batch in batches
        )

    tokens_df = encoded.select("doc_id", "token_ids")
    return map_batches(
        tokens_df, decode, StructType([tokens_df.schema[0]]).add("decoded", "string")
    )


def round_trip(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Combine :func:`encode_documents` and :func:`decode_documents` in one pass, for auditing.

    Returns doc_id, n_tokens, ``packed_ids`` (little-endian unsigned 32-bit integers, the format
    that training data loaders memory-map) and ``decoded``.
    """
    get_codec = _broadcast_tokenizer(docs, tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> Columns:
        packed = get_codec().encode(texts)
        ids = _unpack_token_ids(packed)
        return ids.value_lengths(), packed, get_codec().decode(ids)

    output_ddl = "n_tokens long, packed_ids binary, decoded string"
    return map_texts(
        docs.select("doc_id", to_utf8_bytes()),
        encode_and_decode,
        output_ddl,
        _CHUNK_BYTES,
    )
