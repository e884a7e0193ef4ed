"""Pack documents into training sequences, splitting only those that exceed the sequence length.

``chunk_documents`` tokenises and splits, ``pack_pieces`` assigns each piece a sequence and offset, and
``assemble_sequences`` concatenates the pieces. One packing plan covers the whole corpus, regardless of
its partitioning.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
)

from riskloom import storage
from riskloom.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    configure_python_tasks,
    concat_ranges,
    iter_with_memory_cleanup,
)
from riskloom.llm.byte_bpe import validate_byte_level_tokenizer, worker_tokenizer
from riskloom.llm.expressions import text_or_empty
from riskloom.llm.packing_plan import PackingPattern, plan_sequences
from riskloom.llm.rows import wrap_with_row_number, unwrap_rows
from riskloom.operators.frames import collect_bounded, create_small_df

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
PLACEMENTS_SCHEMA = "length long, first_place long, end_place long, per_sequence long, first_sequence long, first_offset long"


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian unsigned 32-bit). Only a document's first piece can be shorter than ``capacity``.
    A null or empty text yields one piece containing ``eos_id``. Every row is treated as a document, even
    if its id is null or duplicated. Other columns are ignored.
    """
    spark = docs.sparkSession
    configure_python_tasks(spark)
    definition = storage.read_json(spark, tokenizer_path)
    validate_byte_level_tokenizer(definition)
    broadcast_definition = spark.sparkContext.broadcast(json.dumps(definition))

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_with_memory_cleanup(batches):
            token_ids, offsets = worker_tokenizer(broadcast_definition.value).encode(
                batch["text"]
            )
            ids_with_eos = np.insert(token_ids, offsets[1:], eos_id).astype("<u4")
            yield _pieces(batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, capacity)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))
    return texts.mapInArrow(tokenize_and_chunk, PIECES_SCHEMA)


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": to_binary_array(
                token_ids, sizes_to_offsets(ends - starts) * token_ids.itemsize
            ).cast(pa.binary()),
        }
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, order_by: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add ``sequence_id`` (consecutive from 0) and ``offset`` to rows that have a ``length``.

    Spark ranks the pieces by length and builds a histogram of at most ``capacity`` entries. The plan is
    computed from it by dominance reduction followed by best fit, and each piece's rank determines its
    placement. Ties in length are broken by ``order_by``, nulls first; duplicate rows are placed separately.
    Other columns are preserved unless their names clash with an output column. A length outside 1 to
    ``capacity`` raises an error.
    """
    ranked = wrap_with_row_number(pieces, ["length", *order_by]).withColumn(
        "length", col("row.length").cast("long")
    )
    histogram = dict(
        collect_bounded(
            ranked.groupBy("length").count(), capacity, "the list of piece lengths"
        )
    )
    if any(length is None or not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece must hold 1 to {capacity} tokens")
    placements = create_small_df(
        pieces.sparkSession,
        _iter_placements(plan_sequences(histogram, capacity)),
        PLACEMENTS_SCHEMA,
    )
    assigned = ranked.join(broadcast(placements), "length").filter(
        "first_place <= place AND place < end_place"
    )
    return unwrap_rows(
        assigned,
        sequence_id=expr("first_sequence + (place - first_place) DIV per_sequence"),
        offset=expr("first_offset + (place - first_place) % per_sequence * length"),
    )


def _iter_placements(plan: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield placements that map rank ranges of the length-sorted pieces to the patterns using those lengths."""
    allocations = []
    first_sequence = 0
    for contents, num_sequences in plan:
        offset = 0
        for length, num_pieces in contents:
            allocations.append(
                (length, first_sequence, num_sequences, num_pieces, offset)
            )
            offset += length * num_pieces
        first_sequence += num_sequences
    rank = 0
    for length, first_sequence, num_sequences, num_pieces, offset in sorted(
        allocations
    ):
        yield length, rank, rank + num_sequences * num_pieces, num_pieces, first_sequence, offset
        rank += num_sequences * num_pieces


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus the ``doc_ids`` and ``lengths`` for an attention mask."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
