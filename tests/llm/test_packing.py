"""Test sequence packing against the tokenizer, a brute-force optimum and naive best-fit decreasing."""

import os
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from riskloom.llm.batches import flatten_texts
from riskloom.llm.jobs import pack_documents
from riskloom.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from riskloom.llm.packing_plan import (
    best_fit_decreasing,
    extract_dominant_sets,
    plan_sequences,
)
from riskloom.llm.word_cache import WordCache
from tests.llm.samples import EDGE_CASE_TEXTS, random_texts

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sequence_count(plan):
    return sum(pattern.sequences for pattern in plan)


def optimal_sequence_count(lengths, capacity):
    @cache
    def solve(remaining):
        """Return the minimum (sequence count, tokens in the last sequence) over all orderings of the pieces."""
        candidates = []
        for i, length in enumerate(remaining):
            count, load = solve(remaining[:i] + remaining[i + 1 :])
            candidates.append(
                (count, load + length)
                if load + length <= capacity
                else (count + 1, length)
            )
        return min(candidates, default=(0, capacity))

    return solve(tuple(sorted(lengths)))[0]


def test_extracting_dominant_sets_preserves_optimal_sequence_count():
    rng, set_size_counts = random.Random(1), Counter()
    for _ in range(600):
        lengths = [rng.randint(3, 30) for _ in range(9)]
        dominant_sets, remaining = extract_dominant_sets(Counter(lengths), 40)
        remaining_optimum = optimal_sequence_count(Counter(remaining).elements(), 40)
        assert sequence_count(
            dominant_sets
        ) + remaining_optimum == optimal_sequence_count(lengths, 40)
        set_size_counts.update(
            sum(num_pieces for _, num_pieces in pattern.contents)
            for pattern in dominant_sets
        )
    assert set_size_counts.keys() == {1, 2, 3}


def test_histogram_best_fit_matches_naive_best_fit():
    rng = random.Random(2)
    for _ in range(100):
        lengths, expected_loads = [rng.randint(1, 35) for _ in range(80)], []
        for length in sorted(lengths, reverse=True):
            load = max(
                (load for load in expected_loads if load + length <= 50), default=0
            )
            if load:
                expected_loads.remove(load)
            expected_loads.append(load + length)
        plan = best_fit_decreasing(Counter(lengths), 50)
        actual_loads = [
            sum(a * b for a, b in contents)
            for contents, num_sequences in plan
            for _ in range(num_sequences)
        ]
        assert sorted(actual_loads) == sorted(expected_loads)


def test_plan_for_trillions_of_pieces_is_compact_and_complete():
    histogram = {length: 10**12 // (length + 50) for length in range(1, 1025)}
    plan = plan_sequences(histogram, 1024)
    assigned_counts = Counter()
    for contents, num_sequences in plan:
        assert sum(length * num_pieces for length, num_pieces in contents) <= 1024
        for length, num_pieces in contents:
            assigned_counts[length] += num_pieces * num_sequences
    assert assigned_counts == histogram and len(plan) < 4 * 1024


def test_word_cache_returns_same_ids_after_eviction():
    word_cache = WordCache(
        lambda words: pa.array(map(list, words.to_pylist()), pa.list_(pa.int32())),
        max_bytes=300,
    )
    for seed in range(20):
        data, offsets = flatten_texts(pa.array(random_texts(10, "ab ", 30, seed)))
        ids, id_offsets = word_cache.encode(data, offsets, data == ord(" "))
        assert ids.tolist() == data.tolist() and id_offsets.tolist() == offsets.tolist()


def test_packed_sequences_match_tokenizer_ids(frame, like_a_cluster):
    texts = EDGE_CASE_TEXTS + random_texts(
        300, [*"ab ,.\n'é\u00a0\t1!", "'s", "  ", "<|endoftext|>"], 40
    )
    texts.append("a very long text " * 5000)
    pieces_df = chunk_documents(frame(enumerate(texts)), TOKENIZER_PATH, 64, 2)
    packed_df = pack_pieces(pieces_df, 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) <= 64
    )

    ids_by_doc = defaultdict(list)
    for row in sorted(packed_df.collect()):
        assert row.start == len(ids_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        ids_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    assert ids_by_doc == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in enumerate(texts)
    }
    assert sum(map(len, sequences.values())) == sum(map(len, ids_by_doc.values()))


def test_packing_handles_duplicate_rows_null_ids_and_conflicting_columns(frame):
    schema = (
        "doc_id long, piece int, length long, place string, row string, Offset string"
    )
    packed_df = pack_pieces(
        frame(
            [(None, 0, 5, "p", "r", "o")] * 3 + [(1, 0, 5, "p", "r", "o")] * 3, schema
        ),
        10,
    )
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        "place",
        "row",
        "sequence_id",
        "offset",
    ]
    assert sorted(row[3:] for row in packed_df.collect()) == [
        ("p", "r", s, o) for s in range(3) for o in (0, 5)
    ]


def test_empty_input_and_invalid_arguments(frame):
    assert (
        pack_pieces(chunk_documents(frame([]), TOKENIZER_PATH, 64, 2), 64).count() == 0
    )
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        pack_pieces(
            frame([(1, 0, 11), (2, 0, None)], "doc_id long, piece int, length long"), 10
        )
    with pytest.raises(ValueError, match="byte-level"):
        chunk_documents(
            frame([]), TOKENIZER_PATH.replace("byte_bpe_50k", "word_bpe_49k"), 64, 2
        )


def test_sample_corpus_packs_close_to_lower_bound(spark, data_dir):
    pieces = pack_documents(spark, data_dir).toPandas()
    assert pieces.groupby("sequence_id").length.sum().max() <= 1024
    assert pieces.sequence_id.nunique() <= 1.01 * pieces.length.sum() / 1024
