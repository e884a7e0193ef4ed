"""Vectorised Viterbi segmentation of words.

For a unigram vocabulary the best path is the one with the highest sum of piece scores. For a BPE
vocabulary a piece may follow another only if applying BPE to their concatenation yields those same two
pieces. Exactly one path satisfies this constraint throughout, and it is the BPE encoding of the whole word.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np

from riskloom.llm.sorted_hashes import HASH_MULTIPLIER, SortedHashMap

# The 64-bit FNV prime.
HASH_BASE = 0x100000001B3
NO_PIECE, UNKNOWN = -1, -2
# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0
CHARS_PER_PASS = 1 << 17
MEMO_BITS = 21


def _hashes(texts) -> np.ndarray:
    def polynomial_hash(text: str) -> int:
        value = 0
        for character in text:
            value = (value * HASH_BASE + ord(character) + 1) % (1 << 64)
        return value

    return np.array([polynomial_hash(text) for text in texts], np.uint64)


class PieceLattice:
    """Segments words into the pieces of ``scores``, with ids in iteration order. ``merges`` selects BPE."""

    def __init__(self, scores: Mapping[str, float], merges: bool):
        self._hashes = _hashes(scores)
        # The two extra entries are addressed by the negative indices UNKNOWN and NO_PIECE.
        self._scores = np.array(
            [*scores.values(), min(scores.values()) - UNKNOWN_PENALTY, -np.inf]
        )
        self._widths = np.array([*map(len, scores), 1, 0])
        self._widest = int(self._widths.max())
        bigram_hashes = _hashes({a + b for piece in scores for a, b in pairwise(piece)})
        self._joinable = SortedHashMap(
            bigram_hashes, np.ones(len(bigram_hashes), bool), False
        )
        self._merges = merges
        reachable_ids = self._trace_merges(scores) if merges else np.arange(len(scores))
        self._pieces = SortedHashMap(
            self._hashes[reachable_ids], reachable_ids, NO_PIECE
        )

    def segment(self, code_points: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
        """Return the id of the piece that ends at each code point of the words beginning at ``word_starts``.

        Words are first split at character bigrams that occur in no piece, which breaks up text without spaces.
        """
        symbols = code_points.astype(np.uint64) + np.uint64(1)
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.get(
            symbols[:-1] * np.uint64(HASH_BASE) + symbols[1:]
        )
        is_boundary[word_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        lengths = np.diff(boundaries)
        piece_ids = np.empty(len(code_points), np.int64)
        for length in np.unique(lengths).tolist():
            starts = boundaries[:-1][lengths == length]
            for batch in np.array_split(
                starts, min(len(starts), -(-len(starts) * length // CHARS_PER_PASS))
            ):
                positions = batch + np.arange(length)[:, None]
                piece_ids[positions] = self._best_paths(symbols[positions])
        return piece_ids

    def _best_paths(self, symbols: np.ndarray) -> np.ndarray:
        """Run the Viterbi forward pass over words of equal length, one per column, then backtrack."""
        length, num_words = symbols.shape
        word_indices = np.arange(num_words)
        best_scores = np.zeros((length + 1, num_words))
        backpointers = np.full((length + 1, num_words), NO_PIECE)
        suffix_hashes = np.zeros((min(length, self._widest) + 1, num_words), np.uint64)
        for end in range(1, length + 1):
            max_width = min(end, self._widest)
            suffix_hashes[1 : max_width + 1] = (
                suffix_hashes[:max_width] * np.uint64(HASH_BASE) + symbols[end - 1]
            )
            pieces = self._pieces.get(suffix_hashes[1 : max_width + 1])
            pieces[0, pieces[0] == NO_PIECE] = UNKNOWN
            if self._merges:
                previous = backpointers[end - max_width : end][::-1]
                transitions = np.nonzero((pieces >= 0) & (previous >= 0))
                candidates = pieces[transitions]
                pieces[transitions] = np.where(
                    self._may_follow(previous[transitions], candidates),
                    candidates,
                    NO_PIECE,
                )
            path_scores = (
                best_scores[end - max_width : end][::-1] + self._scores[pieces]
            )
            # Break ties in favour of the longest piece, as SentencePiece does.
            best_index = max_width - 1 - path_scores[::-1].argmax(axis=0)
            best_scores[end], backpointers[end] = (
                path_scores[best_index, word_indices],
                pieces[best_index, word_indices],
            )

        path = np.full((length, num_words), NO_PIECE)
        positions = np.full(num_words, length)
        while len(word_indices):
            path[positions - 1, word_indices] = piece = backpointers[
                positions, word_indices
            ]
            positions = positions - self._widths[piece]
            word_indices = word_indices[positions > 0]
            positions = positions[positions > 0]
        return path

    def _trace_merges(self, scores: Mapping[str, float]) -> np.ndarray:
        """Record each piece's merge history and return the ids of the pieces reachable by BPE merges.

        Each step stores the score of the next merge and the piece's first and last parts before that merge.
        """
        piece_to_id = {piece: piece_id for piece_id, piece in enumerate(scores)}
        shape = (len(scores), self._widest)
        self._next_merge = np.full(shape, -np.inf)
        self._first_part, self._last_part = np.zeros(shape, np.int32), np.zeros(
            shape, np.int32
        )
        self._shifts = np.array(
            [pow(HASH_BASE, len(piece), 1 << 64) for piece in scores], np.uint64
        )
        reachable_ids = []
        for piece, piece_id in piece_to_id.items():
            parts = list(piece)
            for step in range(len(piece)):
                self._first_part[piece_id, step], self._last_part[piece_id, step] = (
                    piece_to_id[parts[0]],
                    piece_to_id[parts[-1]],
                )
                merge_scores = [scores.get(a + b, -np.inf) for a, b in pairwise(parts)]
                if (score := max(merge_scores, default=-np.inf)) == -np.inf:
                    break
                index = merge_scores.index(score)
                self._next_merge[piece_id, step] = score
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            if len(parts) == 1:
                reachable_ids.append(piece_id)
        return np.array(reachable_ids)

    @cached_property
    def _memo(self) -> np.ndarray:
        return np.full(1 << MEMO_BITS, -1)

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Memoise ``_stay_apart`` in a fixed-size, direct-mapped cache whose slots hold a pair key and its result."""
        pair_keys = left * len(self._hashes) + right
        slots = (
            pair_keys.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(64 - MEMO_BITS)
        ).view(np.int64)
        cached = self._memo[slots]
        if len(misses := np.flatnonzero(cached >> 1 != pair_keys)):
            self._memo[slots[misses]] = cached[misses] = pair_keys[
                misses
            ] * 2 + self._stay_apart(left[misses], right[misses])
        return cached & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check that no merge crosses two pieces' boundary by replaying their merges, best then leftmost first."""
        is_valid = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        left = left * self._widest
        right = right * self._widest
        while len(pair_indices):
            last = self._last_part.take(left)
            first = self._first_part.take(right)
            boundary_score = self._scores[
                self._pieces.get(
                    self._hashes[last] * self._shifts[first] + self._hashes[first]
                )
            ]
            left_score = self._next_merge.take(left)
            right_score = self._next_merge.take(right)
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_valid[pair_indices[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_score, right_score) > -np.inf
            )
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            pair_indices = pair_indices[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_valid
