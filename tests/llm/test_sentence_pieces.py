"""Test Viterbi segmentation against the SentencePiece library and exhaustive search, and check round trips."""

import os
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor

from riskloom.llm.jobs import encode_documents
from riskloom.llm.piece_lattice import PieceLattice
from riskloom.llm.sentence_pieces import PieceCodec, decode_ids, encode_texts
from tests.llm.samples import EDGE_CASE_TEXTS, random_texts

MODEL_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def codec(spark):
    return PieceCodec.load(spark, MODEL_PATH)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL_PATH)


def test_unigram_segmentation_maximizes_score():
    rng = random.Random(4)
    pieces = sorted({"a", "b", "c", *filter(None, random_texts(60, "abc", 5))})
    scores = {piece: -rng.uniform(1, 9) for piece in pieces}

    @cache
    def best_score(word):
        return max(
            (
                score + best_score(word[len(p) :])
                for p, score in scores.items()
                if word.startswith(p)
            ),
            default=0,
        )

    words = [word for word in random_texts(300, "abc", 14, seed=1) if word]
    offsets = np.cumsum([0, *map(len, words)])
    piece_ids = PieceLattice(scores, merges=False).segment(
        np.array([*map(ord, "".join(words))]), offsets[:-1]
    )
    for word, start, stop in zip(words, offsets, offsets[1:]):
        path = [pieces[piece_id] for piece_id in piece_ids[start:stop] if piece_id >= 0]
        assert "".join(path) == word and sum(map(scores.get, path)) == pytest.approx(
            best_score(word)
        )


def test_bpe_ids_match_sentencepiece_on_edge_cases(library):
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, library.vocab_size())
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "a▁b ▁",
        *random_texts(4000, pieces, 8),
        *random_texts(1000, "ae =-.\n", 60),
    ]
    texts += [char * count for char in " =.a-*" for count in range(70)]
    codec = PieceCodec(library.serialized_model_proto())
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


def test_edge_case_rows_round_trip_losslessly(frame, codec, like_a_cluster):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "a very long text " * 100_000]
    docs_df = frame((None, text) for text in texts).withColumns(
        {"ids": lit("x"), "original": col("text")}
    )
    rows = (
        decode_ids(encode_texts(docs_df, codec), codec)
        .select("text", "original", "lossless")
        .collect()
    )
    assert len(rows) == len(texts) and all(
        row.lossless and row.text == (row.original or "") for row in rows
    )


def test_literal_whitespace_marker_is_flagged_as_lossy(frame, codec):
    assert not encode_texts(frame([(1, "a▁b")]), codec).first().lossless


def test_decoding_handles_control_ids_unknown_ids_and_invalid_utf8(
    frame, codec, library
):
    word_id = library.piece_to_id("▁word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        ([1, word_id, 2],),
        (None,),
        ([word_id, -5, None, 10**6],),
        ([word_id, lead_byte_id],),
    ]
    decoded_df = decode_ids(frame(rows, "ids array<int>"), codec)
    assert [row.text for row in decoded_df.collect()] == [
        "word",
        "",
        "word ⁇  ⁇  ⁇ ",
        "word\ufffd",
    ]
    assert decode_ids(encode_texts(frame([]), codec), codec).collect() == []


def test_job_matches_sentencepiece_ids(spark, data_dir, documents, library):
    actual = encode_documents(spark, data_dir).toArrow().to_pydict()
    assert all(actual["lossless"])
    assert dict(zip(actual["doc_id"], actual["ids"])) == {
        row["doc_id"]: library.encode(row["text"]) for row in documents
    }
