"""Batch byte-pair encoding (BPE) using a trie to share work across common word prefixes.

A token sequence is the encoding of its text if and only if each adjacent pair re-encodes to the
same pair (Berglund and van der Merwe, 2023). The encoding of a prefix is therefore the encoding
of a shorter prefix plus one token, so each trie node only needs to track its last token.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache

# Code point offset that distinguishes a word-final symbol from the same character elsewhere.
_WORD_END_SHIFT = 0x400
_MAX_CACHE_SIZE = 1 << 16


def _mark_word_end(character: str) -> str:
    return chr(ord(character) + _WORD_END_SHIFT)


def _build_trie(words: Iterable[str]) -> dict:
    """Build a nested-dict trie from prefix-free words. A single-word branch is stored as that word."""
    trie: dict = {}
    for word in words:
        node = trie
        for depth, symbol in enumerate(word, 1):
            child = node.setdefault(symbol, word)
            if child is word:
                break
            if isinstance(child, str):
                child = node[symbol] = {child[depth]: child}
            node = child
    return trie


class MergeTable:
    """BPE vocabulary and merges over a byte-level ``alphabet``, with end-of-word marker ``suffix``."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        alphabet: Iterable[str],
        suffix: str,
    ) -> None:
        token_texts = {}
        for character in alphabet:
            token_texts[vocabulary[character]] = character
            token_texts[vocabulary[character + suffix]] = _mark_word_end(character)
        self._rank_of_pair: dict[tuple[int, int], int] = {}
        self._origin = dict.fromkeys(token_texts, (-1, -1, -1))
        for rank, (first, second) in enumerate(merges):
            left, right, token = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            # Skip unreachable merges, which an earlier merge always preempts.
            if (
                left in token_texts
                and right in token_texts
                and self._stay_apart(left, right)
            ):
                token_texts[token] = token_texts[left] + token_texts[right]
                self._origin[token] = (rank, left, right)
                self._rank_of_pair[left, right] = rank
        self._token_of = {symbols: token for token, symbols in token_texts.items()}
        self._length = {token: len(symbols) for token, symbols in token_texts.items()}
        self._beginnings = {
            text[:end] for text in self._token_of for end in range(len(text))
        }
        self._known_apart = lru_cache(_MAX_CACHE_SIZE)(self._stay_apart)
        self._known_endings = lru_cache(_MAX_CACHE_SIZE)(self._endings)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the tokens' boundary, during or after their construction."""
        rank_limit = math.inf
        while self._rank_of_pair.get((left, right), math.inf) >= rank_limit:
            left_rank, _, inner_left = self._origin[left]
            right_rank, inner_right, _ = self._origin[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, inner_left
            elif right_rank >= 0:
                # When the same merge applies at two positions, the leftmost takes precedence.
                rank_limit, right = right_rank + 1, inner_right
            else:
                return True
        return False

    def _endings(self, tail: str) -> tuple[str, int, list[tuple[int, int]]]:
        """Return the active suffix, last symbol's token and multi-symbol suffix tokens of ``tail``.

        Multi-symbol tokens are returned as (token, length) pairs. The active suffix is the longest
        suffix that is a proper prefix of a token; no token that ends later can start before it.
        """
        suffixes = [tail[start:] for start in range(len(tail) + 1)]
        candidates = [
            (self._token_of[s], len(s)) for s in suffixes[:-2] if s in self._token_of
        ]
        active_suffix = next(s for s in suffixes if s in self._beginnings)
        return active_suffix, self._token_of[tail[-1]], candidates

    def _extend(self, states: list[int], tail: str, symbols: str) -> str:
        """Append each extended prefix's last token to ``states`` and return the new active suffix."""
        for symbol in symbols:
            tail, last_token, candidates = self._known_endings(tail + symbol)
            for token, length in candidates:
                if length > len(states) or self._known_apart(states[-length], token):
                    last_token = token
                    break
            states.append(last_token)
        return tail

    def _tokens(self, states: list[int]) -> list[int]:
        tokens, end = [], len(states)
        while end:
            tokens.append(states[end - 1])
            end -= self._length[tokens[-1]]
        return tokens[::-1]

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield (word, token ids) for each distinct non-empty word, encoding shared prefixes once."""
        marked_to_word = {word[:-1] + _mark_word_end(word[-1]): word for word in words}
        states: list[int] = []
        stack = [(0, "", branch) for branch in _build_trie(marked_to_word).items()]
        while stack:
            depth, tail, (symbol, child) = stack.pop()
            del states[depth:]
            if isinstance(child, str):
                self._extend(states, tail, child[depth:])
                yield marked_to_word[child], self._tokens(states)
            else:
                tail = self._extend(states, tail, symbol)
                stack += [(depth + 1, tail, branch) for branch in child.items()]
