"""Vectorized prefix-free parsing (Boucher et al., 2019), applied to one chunk of rows at a time.

A *trigger* is a window of text selected by its rolling hashes, and a *phrase* runs from one
trigger to the end of the next. Each corpus suffix is the *tail* (a suffix) of one phrase followed
by a suffix of the parse, so corpus suffixes sort by tail first and by parse suffix second.

A window is a trigger if its minimum rolling hash is its first or its last. Like the usual modulo
test, this depends only on the window's own bytes. It also bounds the phrase length for any input,
which the modulo test does not, so every repeat of the minimum length contains a complete phrase.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tillsight.llm.batches import concat_text_bytes

_BYTE_BASE = 0x9E3779B1
_PHRASE_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class ParseParams:
    """Parsing sizes in bytes, derived from the minimum repeat length."""

    min_bytes: int

    def __post_init__(self) -> None:
        if self.min_bytes < 4:
            raise ValueError("a repeat must be at least 4 bytes long")

    @property
    def hashed(self) -> int:
        """Rolling hash window size; always a power of two."""
        return min(16, 1 << ((self.min_bytes // 4).bit_length() - 1))

    @property
    def max_gap(self) -> int:
        """Maximum distance between the starts of consecutive triggers."""
        return (self.min_bytes - self.hashed) // 3

    @property
    def trigger(self) -> int:
        """Trigger length, which is also the overlap between adjacent phrases."""
        return self.max_gap + self.hashed

    @property
    def stem(self) -> int:
        """Guaranteed length of a repeat from its first trigger; covers at least one phrase."""
        return self.min_bytes - self.max_gap


class ParseSuffixes(NamedTuple):
    """One entry per trigger, for corpus suffixes starting at ``cut`` or up to ``gap`` bytes earlier."""

    text: np.ndarray
    cut: np.ndarray
    gap: np.ndarray
    reach: np.ndarray  # number of bytes compared, starting at the cut offset
    lead: np.ndarray  # hash of the phrases within the stem
    context: np.ndarray  # hash of all phrases spanning the compared range


def find_trigger_starts(data: np.ndarray, params: ParseParams) -> np.ndarray:
    """Return the trigger start offsets in a byte array. Hash ties resolve to the leftmost minimum."""
    if len(data) < params.trigger:
        return np.empty(0, np.int64)
    hashes = data.astype(np.uint32) * np.uint32(_BYTE_BASE)
    width = 1
    while width < params.hashed:
        hashes = (
            hashes[:-width] * np.uint32(pow(_BYTE_BASE, width, 2**32)) + hashes[width:]
        )
        width *= 2
    gap = params.max_gap
    rolling_min, width = hashes, 1
    while step := min(width, gap - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width += step
    return np.flatnonzero(
        (hashes[:-gap] <= rolling_min[1:]) | (hashes[gap:] < rolling_min[:-1])
    )


def _hash_phrase_runs(
    phrase_hashes: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each slice ``phrase_hashes[start:end]``."""
    powers = np.cumprod(np.full(len(phrase_hashes), _PHRASE_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(phrase_hashes), pow(_PHRASE_BASE, -1, 2**64), np.uint64)
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(phrase_hashes * powers)]
    )
    return ((prefix_sums[end] - prefix_sums[start]) * inverse_powers[start]).view(
        np.int64
    )


def parse_texts(texts: pa.Array, params: ParseParams) -> ParseSuffixes:
    """Parse texts of at least ``min_bytes`` into phrases, each identified by its content hash."""
    data, offsets = concat_text_bytes(texts)
    triggers = find_trigger_starts(data, params)
    text_ends = offsets[np.searchsorted(offsets, triggers, side="right")]
    triggers = triggers[triggers + params.trigger <= text_ends]

    # The first and last phrases of each text extend to the text's boundaries.
    triggers_before = np.searchsorted(triggers, offsets)
    starts = np.insert(triggers, triggers_before[:-1], offsets[:-1])
    ends = np.insert(triggers + params.trigger, triggers_before[1:], offsets[1:])
    phrases = map(
        data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist())
    )
    phrase_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, phrases), np.uint64, len(starts)
    )

    text_idx = np.repeat(np.arange(len(texts)), np.diff(triggers_before))
    phrase_idx = np.arange(len(triggers)) + text_idx + 1
    long_enough = starts[phrase_idx - 1] + params.min_bytes <= offsets[text_idx + 1]
    text_idx = text_idx[long_enough]
    phrase_idx = phrase_idx[long_enough]
    cut = starts[phrase_idx]
    compare_len = np.minimum(params.min_bytes, offsets[text_idx + 1] - cut)
    # A text's last phrase does not end in a trigger, so it is never included in the lead hash.
    lead_end = (
        np.searchsorted(starts, cut + params.stem - params.trigger, side="right") - 1
    )
    return ParseSuffixes(
        text=text_idx,
        cut=cut - offsets[text_idx],
        gap=cut - starts[phrase_idx - 1],
        reach=compare_len,
        lead=_hash_phrase_runs(phrase_hashes, phrase_idx, lead_end),
        context=_hash_phrase_runs(
            phrase_hashes, phrase_idx - 1, np.searchsorted(ends, cut + compare_len) + 1
        ),
    )


def _sort_with_lcp(
    buckets: np.ndarray, strings: list[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order by (bucket, string) and the longest common prefix (LCP) array.

    A negative LCP means that the previous row belongs to a different bucket.
    """
    padded = np.array(strings, f"S{width + 1}").view(np.uint8).reshape(len(strings), -1)
    sort_keys = np.hstack([buckets.astype(">u4").view(np.uint8).reshape(-1, 4), padded])
    order = np.argsort(sort_keys.view(f"S{sort_keys.shape[1]}").ravel())
    mismatches = np.ones(sort_keys.shape, bool)
    mismatches[1:, :-1] = sort_keys[order[1:], :-1] != sort_keys[order[:-1], :-1]
    return order, mismatches.argmax(axis=1) - 4


def find_repeated_tails(
    buckets: np.ndarray, before: list[bytes], after: list[bytes], slack: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's shortest and longest phrase tail length that starts a repeat, or -1.

    Rows in a bucket share a stem that is ``slack`` bytes shorter than the minimum repeat length.
    ``before`` holds the phrase bytes preceding the stem, and ``after`` the bytes following it.

    Sorting by ``after`` gives the suffix array of the parse. Sorting the reversed phrases ranks
    dictionary suffixes of all lengths at once. For each tail length, corpus suffixes are ordered
    by tail and then by parse suffix, which makes repeats adjacent.
    """
    width = int(slack.max())
    parse_order, parse_lcp = _sort_with_lcp(buckets, after, width)
    tail_order, tail_lcp = _sort_with_lcp(
        buckets, [phrase[::-1] for phrase in before], width
    )

    # From here on, rows are indexed in the order of the parse's suffix array.
    tail_positions = np.argsort(tail_order)[parse_order]
    slack = slack[parse_order]
    max_tail_len = np.fromiter(map(len, before), np.int64)[parse_order]
    min_tail_len = slack - np.fromiter(map(len, after), np.int64)[parse_order]

    shortest, longest = np.full((2, len(buckets)), -1)
    for tail_len in range(int(max_tail_len.max()) + 1):
        suffixes = np.flatnonzero(
            (min_tail_len <= tail_len) & (tail_len <= max_tail_len)
        )
        tail_rank = np.cumsum(tail_lcp < tail_len)[tail_positions[suffixes]]
        by_tail = np.argsort(tail_rank, kind="stable")
        corpus_order = suffixes[by_tail]
        parse_rank = np.cumsum(parse_lcp < slack - tail_len)[corpus_order]
        matches = np.flatnonzero(
            (np.diff(tail_rank[by_tail]) == 0) & (np.diff(parse_rank) == 0)
        )
        repeated = parse_order[corpus_order[np.concatenate([matches, matches + 1])]]
        shortest[repeated[longest[repeated] < 0]] = tail_len
        longest[repeated] = tail_len
    return shortest, longest
