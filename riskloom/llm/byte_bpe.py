"""Byte-level BPE tokenization using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from riskloom.llm.batches import flatten_texts, to_list_array, sizes_to_offsets
from riskloom.llm.word_cache import WordCache

WORDS_PER_CALL = 512
BLANKS, STOPS = b" \n", b",."


def validate_byte_level_tokenizer(definition: dict) -> None:
    """Raise ``ValueError`` unless encoding word by word gives the same ids as encoding the whole text."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_cross_word_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or set(token["content"].encode()) & set(BLANKS + STOPS)
        for token in definition.get("added_tokens", [])
    )
    has_unsupported_steps = any(
        definition.get(step) for step in ("normalizer", "truncation", "padding")
    )
    if (
        not is_byte_level
        or pre_tokenizer.get("add_prefix_space")
        or has_cross_word_tokens
        or has_unsupported_steps
    ):
        raise ValueError(
            "the tokenizer must be a plain byte-level BPE, without normaliser, prefix space or padding"
        )


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level pre-tokenizer splits, regardless of context.

    These are a space or newline after visible ASCII, a space before visible ASCII, and a comma or period
    after a lowercase ASCII letter. All other splits are left to the tokenizer.
    """
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_lowercase = (data >= ord("a")) & (data <= ord("z"))
    boundaries = np.zeros(len(data), bool)
    boundaries[1:] = (
        _byte_mask(data[1:], BLANKS) & is_visible[:-1]
        | _byte_mask(data[1:], STOPS) & is_lowercase[:-1]
    )
    boundaries[:-1] |= (data[:-1] == ord(" ")) & is_visible[1:]
    return boundaries


def _byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == byte for byte in byte_values])


class ByteBpeTokenizer:
    """Byte-level BPE tokenizer that caches token ids per word."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        for token in json.loads(definition)["added_tokens"]:
            self._token_bytes[token["id"]] = len(token["content"].encode())
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and per-text offsets."""
        data, offsets = flatten_texts(texts)
        return self._cache.encode(data, offsets, find_word_boundaries(data))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        texts = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        batches = (
            [texts[i : i + WORDS_PER_CALL]]
            for i in range(0, len(texts), WORDS_PER_CALL)
        )
        encoded = (
            self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return to_list_array(
            ids,
            np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]), flatten_texts(words)[1]
            ),
        )


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> ByteBpeTokenizer:
    """Return one tokenizer per Python worker, so that its word cache is reused across tasks."""
    return ByteBpeTokenizer(definition)
