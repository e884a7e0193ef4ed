"""Encoding and decoding with a unigram or BPE SentencePiece model that uses byte fallback.

The ``sentencepiece`` library is only used to load the model and normalise text. Segmentation uses the
batched Viterbi search in ``piece_lattice``, run once per distinct word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from riskloom import storage
from riskloom.llm.batches import (
    to_binary_array,
    flatten_texts,
    to_list_array,
    sizes_to_offsets,
    configure_python_tasks,
    iter_with_memory_cleanup,
    slice_by_size,
)
from riskloom.llm.expressions import text_or_empty
from riskloom.llm.piece_lattice import UNKNOWN, PieceLattice
from riskloom.llm.word_cache import WordCache

# SentencePiece's whitespace marker, and the text that an unknown piece decodes to.
SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "
IDS_PER_DECODE = 1 << 18


class PieceCodec:
    """Encodes Arrow string arrays to lists of token ids, and decodes them back."""

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        scores = {}
        piece_ids = []
        byte_ids = {}
        surfaces = []
        for token_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(token_id)
            if processor.is_byte(token_id):
                byte_ids[int(piece[1:-1], 16)] = token_id
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(
                    UNKNOWN_TEXT.encode() if processor.is_unknown(token_id) else b""
                )
            else:
                scores[piece] = processor.get_score(token_id)
                piece_ids.append(token_id)
                surfaces.append(piece.replace(SPACE_MARK, " ").encode())
        if len(byte_ids) < 256 or any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in scores
        ):
            raise ValueError(
                "the model must fall back to bytes, and its pieces must not span words"
            )
        self._piece_ids = np.array(piece_ids, np.int32)
        self._byte_ids = np.array([byte_ids[byte] for byte in range(256)], np.int32)
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._adds_space = processor.normalize("a").startswith(SPACE_MARK)
        # A BPE model's scores are negated ranks, whereas a unigram model's are log-probabilities.
        self._lattice = PieceLattice(
            scores, merges=all(score.is_integer() for score in scores.values())
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PieceCodec:
        return cls(storage.read_bytes(spark, path))

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = pa.array(
            [self._processor.normalize(text) for text in texts.to_pylist()],
            pa.large_string(),
        )
        data, offsets = flatten_texts(normalized)
        return to_list_array(
            *self._cache.encode(data, offsets, _find_word_starts(data))
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode lists of token ids to UTF-8 bytes."""
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        chunks = [pa.array([], pa.large_binary())]
        for row_slice in slice_by_size(sizes, IDS_PER_DECODE):
            token_ids = ids[row_slice].flatten().fill_null(-1).to_numpy()
            token_ids = np.where(
                (token_ids >= 0) & (token_ids < len(self._surfaces)),
                token_ids,
                self._processor.unk_id(),
            )
            data, offsets = flatten_texts(self._surfaces.take(token_ids))
            chunks.append(
                to_binary_array(data, offsets[sizes_to_offsets(sizes[row_slice])])
            )
        decoded = pa.concat_arrays(chunks)
        if not self._adds_space:
            return decoded
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, b""),
            decoded,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words by assigning at most one token id per byte, so unknown characters need no special case."""
        data, offsets = flatten_texts(words)
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        pieces = self._lattice.segment(
            code_points, np.searchsorted(char_starts, offsets[:-1])
        )
        is_unknown = np.repeat(
            pieces == UNKNOWN, np.diff(char_starts, append=len(data))
        )
        ids = np.where(is_unknown, self._byte_ids[data], -1)
        ids[char_starts[pieces >= 0]] = self._piece_ids[pieces[pieces >= 0]]
        return to_list_array(ids[ids >= 0], sizes_to_offsets(ids >= 0)[offsets])


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first byte of each run of whitespace markers."""
    first, second, third = SPACE_MARK.encode()
    is_start = np.zeros(len(data), bool)
    is_start[:-2] = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    is_start[3:] &= ~is_start[:-3]
    return is_start


def encode_texts(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Add the token ``ids`` of each full ``text`` and a ``lossless`` flag for whether the text round-trips.

    Information is only lost through the model's normalisation, for example of a literal U+2581. Null or
    empty text produces no ids. Rows, including duplicates, are encoded independently without a shuffle.
    Other columns are preserved unless their names collide with an output column.
    """
    configure_python_tasks(docs.sparkSession)
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    @arrow_udf("ids array<int>, lossless boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_with_memory_cleanup(batches):
            ids = broadcast_codec.value.encode(texts)
            lossless = pc.equal(
                broadcast_codec.value.decode(ids), texts.cast(pa.large_binary())
            )
            yield pa.StructArray.from_arrays([ids, lossless], ["ids", "lossless"])

    encoded_df = docs.withColumn("ids", encode(text_or_empty("text")))
    return encoded_df.withColumns(
        {"ids": col("ids.ids"), "lossless": col("ids.lossless")}
    )


def decode_ids(encoded_df: DataFrame, codec: PieceCodec) -> DataFrame:
    """Decode each row's ``ids`` into the ``text`` column.

    Null lists and control ids decode to an empty string, null or out-of-vocabulary ids decode to
    ``UNKNOWN_TEXT``, and invalid UTF-8 is replaced with U+FFFD.
    """
    configure_python_tasks(encoded_df.sparkSession)
    broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(codec)

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in iter_with_memory_cleanup(batches):
            yield broadcast_codec.value.decode(ids).cast(pa.binary())

    return encoded_df.withColumn("text", make_valid_utf8(decode("ids").cast("string")))
