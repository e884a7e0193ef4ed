"""Test Kneser-Ney smoothing against its recursive definition and language ID against held-out labels."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import create_map, lit

from riskloom.llm import kneser_ney
from riskloom.llm.jobs import identify_languages
from riskloom.llm.kneser_ney import KneserNeyModel, iter_ngram_chunks
from riskloom.llm.kneser_ney_tables import KneserNeyTables
from riskloom.llm.language_id import LanguageIdentifier
from riskloom.llm.language_models import TableBackedModels, BroadcastModels
from riskloom.sources.tables import read_table
from tests.llm.samples import EDGE_CASE_TEXTS, random_texts
from tests.support import get_physical_plan

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def get_ngram_keys(texts):
    return np.concatenate([keys for keys, _, _ in iter_ngram_chunks(texts)])


def spelled(key):
    return "".join(chr(int(key) >> shift & 0xFFFF) for shift in (48, 32, 16, 0))


def reference_probability(counts, ngram):
    if not ngram:
        return 2.0**-16
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_ngrams_ignore_case_punctuation_and_adjacent_texts():
    assert [spelled(key) for key in get_ngram_keys(["Ab, 12 É!"])] == [
        "\0\0 a",
        "\0 ab",
        " ab ",
        "ab é",
        "b é ",
    ]
    assert (
        get_ngram_keys(["other", "12", "-- ab é"])[-5:].tolist()
        == get_ngram_keys(["Ab, 12 É!"]).tolist()
    )


def test_text_longer_than_chunk_is_not_truncated(monkeypatch):
    monkeypatch.setattr(kneser_ney, "CHUNK_CHARS", 10)
    letters = "".join(
        spelled(key)[-1] for key in get_ngram_keys(["x" * 25 + "." * 30 + "yz"])
    )
    assert letters.replace(" ", "") == "x" * 25 + "yz"


def test_model_probabilities_match_reference_and_sum_to_one():
    keys = get_ngram_keys(random_texts(30, "aabcd ", 40))
    model = KneserNeyModel(*np.unique(keys, return_counts=True))
    counts = Counter(map(spelled, keys))
    query_keys = get_ngram_keys(["abcd dcba xay"])
    expected = [
        -math.log2(reference_probability(counts, spelled(key))) for key in query_keys
    ]
    assert model.bits(query_keys) == pytest.approx(expected, rel=1e-5)
    for context in query_keys >> np.uint64(16) << np.uint64(16):
        assert np.exp2(
            -model.bits(context + np.arange(1 << 16, dtype=np.uint64))
        ).sum() == pytest.approx(1, rel=1e-5)


def test_tables_match_reference_including_language_without_ngrams(frame):
    keys_by_lang = {
        "a": get_ngram_keys(random_texts(30, "aabcd ", 40)),
        "b": get_ngram_keys(random_texts(30, "a한글 ", 40)),
        "c": [],
    }
    counts = [
        (lang, int(key.view(np.int64)), n)
        for lang, keys in keys_by_lang.items()
        for key, n in Counter(keys).items()
    ]
    tables = KneserNeyTables(
        frame(counts, "lang string, ngram long, count long"), list(keys_by_lang)
    )
    query_keys = np.unique(
        get_ngram_keys(["abcd dcba xay 한글a한글"]).view(np.int64)
    ).tolist()
    bits_by_key = dict(tables.with_bits(frame(zip(query_keys), "ngram long")).collect())
    for key in query_keys:
        probabilities = [
            reference_probability(Counter(map(spelled, keys)), spelled(key))
            for keys in keys_by_lang.values()
        ]
        assert bits_by_key[key] == pytest.approx(-np.log2(probabilities), rel=1e-5)


def test_held_out_documents_are_identified_and_accepted(spark, data_dir, documents):
    labels = {document["doc_id"]: document["lang"] for document in documents}
    rows = identify_languages(spark, data_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.98
    assert np.mean([row.rejected for row in held_out]) < 0.02


@pytest.fixture(scope="module")
def identifier(spark, data_dir):
    return LanguageIdentifier.fit(read_table(spark, data_dir, "documents"))


def test_rejects_unknown_languages_and_texts_without_letters(
    frame, documents, identifier
):
    known_doc = documents[0]
    # The unknown-language texts are synthetic.
    unknown_texts = [
        "Это совсем другой язык и другие буквы",
        "zszyj kwiq vvxkp yzzuk wkyj qyzx " * 5,
    ]
    texts = [
        known_doc["text"],
        known_doc["text"],
        known_doc["text"] * 400,
        *unknown_texts,
        None,
        "",
        "12 + 3 = 15!",
    ]
    docs_df = frame((None, text) for text in texts).withColumns(
        {"score": lit("x"), "fit": lit("kept")}
    )
    rows = identifier.identify(docs_df).collect()
    assert [row.rejected for row in rows] == [False] * 3 + [True] * 5
    assert [row.lang_pred for row in rows[:3]] == [known_doc["lang"]] * 3 and rows[
        0
    ] == rows[1]
    assert all(row.lang_pred in identifier.languages for row in rows[3:5])
    assert {
        (row.lang_pred, row.score, row.cross_entropy, row.fit) for row in rows[5:]
    } == {("und", 0.0, None, "kept")}


def test_table_backed_models_match_broadcast_models(
    spark, frame, data_dir, documents, identifier, monkeypatch
):
    monkeypatch.setattr("riskloom.llm.rows.MAX_HOT_KEYS", 16)
    table_backed = LanguageIdentifier.fit(
        read_table(spark, data_dir, "documents"), broadcast_bytes=200_000
    )
    assert isinstance(identifier.models, BroadcastModels) and isinstance(
        table_backed.models, TableBackedModels
    )
    assert table_backed.usual_bits == pytest.approx(identifier.usual_bits, rel=1e-6)

    # The unknown-language text is synthetic.
    texts = (
        [document["text"] for document in documents]
        + EDGE_CASE_TEXTS
        + ["Это совсем другой язык"] * 500
    )
    conflicting_columns = {
        name: create_map(lit(1), lit(name))
        for name in ("score", "fit", "row", "text_key", "uses")
    }
    docs_df = frame(
        [*enumerate(texts), (0, texts[0]), (-1, texts[0] * 400)]
    ).withColumns(conflicting_columns)
    broadcast_df = identifier.identify(docs_df)
    table_backed_df = table_backed.identify(docs_df)
    assert (
        "Exchange" not in get_physical_plan(broadcast_df)
        and table_backed_df.dtypes == broadcast_df.dtypes
    )
    sorted_results = (
        sorted(df.collect(), key=lambda row: row.doc_id)
        for df in (table_backed_df, broadcast_df)
    )
    for actual, expected in zip(*sorted_results, strict=True):
        approx_expected = [
            pytest.approx(value, rel=1e-5) if isinstance(value, float) else value
            for value in expected
        ]
        assert list(actual) == approx_expected
    assert table_backed.identify(frame([])).count() == 0


def test_ties_resolve_to_first_language_alphabetically(frame):
    docs_df = frame(
        [
            (1, "the same words", "b"),
            (2, "the same words", "a"),
            (3, None, "c"),
            (4, "word", None),
        ],
        LABELLED_SCHEMA,
    )
    rows = LanguageIdentifier.fit(docs_df).identify(docs_df).collect()
    assert [(row.lang_pred, row.score) for row in rows] == [
        ("a", 0.5),
        ("a", 0.5),
        ("und", 0.0),
        ("a", 0.5),
    ]


def test_empty_training_set_predicts_undetermined(frame):
    identifier = LanguageIdentifier.fit(frame([], LABELLED_SCHEMA))
    assert identifier.identify(frame([])).count() == 0
    assert identifier.identify(frame([(1, "word")])).first()[2:] == (
        0.0,
        "und",
        None,
        True,
    )
