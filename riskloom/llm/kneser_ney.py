"""Character n-gram extraction and an interpolated Kneser-Ney language model (Chen and Goodman, 1998).

Text is normalized to lowercase letters and combining marks, with each run of other characters collapsed to one
space. An n-gram key packs 16 bits per character, with the last character in the lowest bits, so suffixes and
contexts can be extracted with masks and shifts.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

from riskloom.llm.batches import sizes_to_offsets, slice_by_size
from riskloom.llm.sorted_hashes import SortedHashMap

ORDER = 4
SYMBOL_BITS = 16
DEFAULT_DISCOUNT = 0.75
SPACE = ord(" ")
CHUNK_CHARS = 1 << 20
# Unicode has no letters beyond its first four planes.
LETTERS_END = 0x40000
# Letters that do not fit in 16 bits are mapped to the surrogate and private-use ranges, which contain no letters.
FOLDED_CODE_POINTS = range(0xD800, 0xF900)


@cache
def _build_symbol_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, SPACE, np.uint16)
    for code_point in range(LETTERS_END):
        if unicodedata.category(chr(code_point))[0] in "LM":
            lowercase = ord(chr(code_point).lower()[0])
            table[code_point] = (
                lowercase
                if lowercase < 1 << SYMBOL_BITS
                else FOLDED_CODE_POINTS[lowercase % len(FOLDED_CODE_POINTS)]
            )
    return table


def _ngram_suffix(keys: np.ndarray, length: int) -> np.ndarray:
    return keys & np.uint64((1 << SYMBOL_BITS * length) - 1)


def iter_ngram_chunks(
    texts: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each symbol, in chunks of bounded size. Texts with no letters are skipped.

    Each chunk is a tuple of the n-gram keys, the offsets of the text segments within those keys, and the index
    of each segment's source text.
    """
    segments = [
        (text_index, text[start : start + CHUNK_CHARS] + " ")
        for text_index, text in enumerate(texts)
        if any(map(str.isalpha, text))
        for start in range(0, len(text), CHUNK_CHARS)
    ]
    sizes = np.array([len(segment) for _, segment in segments], np.int64)
    for chunk_slice in slice_by_size(sizes, CHUNK_CHARS):
        text_indices, segment_texts = zip(*segments[chunk_slice])
        symbols = _build_symbol_table().take(
            np.frombuffer("".join(segment_texts).encode("utf-32-le"), "<u4")
        )
        keep_mask = symbols != SPACE
        keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
        lengths = np.add.reduceat(
            keep_mask, sizes_to_offsets(sizes[chunk_slice])[:-1], dtype=np.int64
        )
        if lengths.any():
            offsets = sizes_to_offsets(lengths[lengths > 0])
            yield _build_ngram_keys(symbols[keep_mask], offsets), offsets, np.array(
                text_indices
            )[lengths > 0]


def _build_ngram_keys(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack n-grams into 64-bit keys. Each segment is left-padded with a space, and no n-gram spans two segments."""
    windows = np.zeros((len(symbols), ORDER), "<u2")
    for lag in range(ORDER):
        windows[lag:, lag] = symbols[: max(len(symbols) - lag, 0)]
    for prefix_length in range(1, ORDER):
        prefix_ends = (
            offsets[:-1][np.diff(offsets) >= prefix_length] + prefix_length - 1
        )
        windows[prefix_ends, prefix_length:] = 0
        windows[prefix_ends, prefix_length] = SPACE
    return windows.view("<u8").ravel()


class KneserNeyModel:
    """Character language model with interpolated Kneser-Ney smoothing.

    P(c | context) is the n-gram's discounted probability plus the context's backoff weight times the
    lower-order probability. Lower orders use continuation counts (the number of distinct characters that
    precede an n-gram) instead of occurrence counts.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self._orders: list[tuple[SortedHashMap, SortedHashMap]] = []
        for order in range(ORDER, 0, -1):
            discount = _estimate_discount(counts)
            contexts, context_indices = np.unique(
                keys >> np.uint64(SYMBOL_BITS), return_inverse=True
            )
            context_totals = np.bincount(context_indices, counts)
            discounted_probs = (
                (counts - discount) / context_totals[context_indices]
            ).astype(np.float32)
            backoff_weights = (
                discount * np.bincount(context_indices) / context_totals
            ).astype(np.float32)
            self._orders.insert(
                0,
                (
                    SortedHashMap(keys, discounted_probs, 0),
                    SortedHashMap(contexts, backoff_weights, 1),
                ),
            )
            keys, counts = np.unique(_ngram_suffix(keys, order - 1), return_counts=True)

    def bits(self, keys: np.ndarray) -> np.ndarray:
        """Return the surprisal of each n-gram in bits: -log2 P(last character | context)."""
        probability = np.full(len(keys), 2.0**-SYMBOL_BITS)
        for order, (discounted_probs, backoff_weights) in enumerate(self._orders, 1):
            ngrams = _ngram_suffix(keys, order)
            probability = (
                discounted_probs.get(ngrams)
                + backoff_weights.get(ngrams >> np.uint64(SYMBOL_BITS)) * probability
            )
        return -np.log2(probability)


def _estimate_discount(counts: np.ndarray) -> float:
    """Return Ney's discount estimate from the numbers of n-grams seen once and twice, or the default if either is 0."""
    n1 = np.count_nonzero(counts == 1)
    n2 = np.count_nonzero(counts == 2)
    return n1 / (n1 + 2 * n2) if n1 and n2 else DEFAULT_DISCOUNT
