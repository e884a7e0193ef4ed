"""Tests for the corpus pipeline, using a sample corpus with injected synthetic documents."""

import os

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from riskloom.llm.jobs import END_OF_DOCUMENT_ID, packing_manifest
from riskloom.llm.packing import assemble_sequences
from riskloom.storage import checkpoint_as_parquet
from tests.llm.samples import random_texts
from tests.support import collect_sorted

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, frame, tiny_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    ]
    _, text, lang, *_ = next(
        row for row in rows if len(row[1]) > 3000 and not any(map(str.isdigit, row[1]))
    )
    clean_text = " ".join(reversed(text.split()))
    pii_text = " ".join(text.split()[::2]) + " jo@mail.example.org"
    injected = {
        1001: clean_text,
        1002: clean_text,
        1003: f"{clean_text} the",
        1004: pii_text,
        1005: None,
        1006: "12 34",
    }
    rows += [
        (doc_id, text, lang, None, len(text or "")) for doc_id, text in injected.items()
    ]
    rows += [
        rows[-6],
        (1007, "Это совсем другой язык и другие буквы", None, None, None),
    ]
    docs = frame(rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "'mine' AS score", "'mine' AS spans"
    )

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = checkpoint_as_parquet(stage(spark, docs, tiny_dir))
        assert result.dtypes == docs.dtypes
        docs = result
        stage_outputs.append(sorted(docs.collect(), key=lambda row: row.doc_id))
    injected_ids = [
        [row.doc_id for row in output if row.doc_id > 1000] for output in stage_outputs
    ]
    assert injected_ids == [[1001, 1001, 1002, 1003, 1004], [1001, 1004], [1001, 1004]]
    assert len(stage_outputs[0]) >= 0.97 * len(rows)
    unchanged, redacted = stage_outputs[2][-2:]
    assert unchanged == stage_outputs[0][-5] and (unchanged.score, unchanged.spans) == (
        "mine",
        "mine",
    )
    assert redacted.text.endswith(" [EMAIL]") and redacted.n_chars == len(redacted.text)

    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tiny_dir)
    assert {row.doc_id for row in packed.collect()} == {
        row.doc_id for row in stage_outputs[2]
    }


def test_language_filter_drops_unknown_languages_regardless_of_label_and_keeps_clean_texts(
    spark, frame, data_dir, documents
):
    # The unknown-language and gibberish texts are synthetic.
    russian = "Это совсем другой язык и другие буквы"
    gibberish = "zszyj kwiq vvxkp yzzuk wkyj qyzx " * 5
    random_letters = " ".join(random_texts(200, "abcdefghijklmnopqrstuvwxyz", 9))
    outliers = [(russian, "en"), (russian, "en"), (russian, None), (gibberish, "en")]
    # One of these labels matches the best-scoring language, which must not widen the tolerance.
    outliers += [
        (random_letters, lang)
        for lang in sorted({document["lang"] for document in documents})
    ]
    sample_rows = [tuple(document.values()) for document in documents]
    docs = frame(
        sample_rows + [(-1, text, lang, None, len(text)) for text, lang in outliers],
        DOCUMENT_SCHEMA,
    )
    retained_rows = [
        tuple(row)
        for row in corpus_pipeline.keep_known_languages(spark, docs, data_dir).collect()
    ]
    assert sum(row[0] == -1 for row in retained_rows) == 0
    # Some sample texts mix two languages, and the tolerance may reject up to 0.1% of texts.
    assert set(retained_rows) <= set(sample_rows) and len(retained_rows) == len(
        set(retained_rows)
    ) >= 0.999 * len(sample_rows)


def test_training_sequences_can_be_assembled_from_last_stage(spark, frame, tiny_dir):
    texts = [
        None,
        "",
        "a short text",
        "a much longer text " * 700,
        *random_texts(20, "abc ", 900),
    ]
    docs = frame(enumerate(texts))
    packed = checkpoint_as_parquet(
        corpus_pipeline.pack_sequences(spark, docs, tiny_dir)
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    token_ids_by_doc = [[] for _ in texts]
    for row in packed.orderBy("piece").collect():
        token_ids_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    assert token_ids_by_doc == [
        [*tokenizer.encode(text or "").ids, END_OF_DOCUMENT_ID] for text in texts
    ]
    assert collect_sorted(packed.drop("ids")) == collect_sorted(packing_manifest(docs))


def test_empty_corpus_yields_no_sequences(spark, frame, folder):
    frame([], DOCUMENT_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
