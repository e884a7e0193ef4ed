"""Word-level tokenisation cache. Most words in a corpus are repeats, so their token ids can be reused."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.batches import to_binary_array, flatten_lists

CACHE_BYTES = 24 << 20


class WordCache:
    """Cache of token ids keyed by word. ``encode_words`` maps an array of UTF-8 words to an array of id lists."""

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        max_bytes: int = CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the texts in ``data`` and each text's offset into them.

        ``split_mask`` marks the bytes before which a text can be split without changing its tokenisation.
        """
        is_boundary = np.append(split_mask, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(to_binary_array(data, boundaries))
        ids, word_offsets = flatten_lists(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        while (
            len(self._words) and self._words.nbytes + self._ids.nbytes > self._max_bytes
        ):
            # Evict the newer half, since frequent words tend to be cached early.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        batch_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        if len(uncached_words := distinct_words.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(uncached_words)
            )
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(uncached_words)]
            )
            self._words = pa.concat_arrays([self._words, uncached_words])
        return self._ids.take(cache_indices)
