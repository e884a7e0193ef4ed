"""Test PII detection against reference regular expressions. All names, numbers and keys are synthetic."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from riskloom.llm.jobs import find_personal_data
from riskloom.llm.pii import SpanClassifier, redact
from riskloom.llm.weak_supervision import (
    estimate_reliabilities,
    fit_soft_labels,
    sigmoid,
)
from riskloom.sources.tables import read_table
from tests.llm.samples import random_texts
from tests.support import get_physical_plan


def extract_digits(value):
    return [int(digit) for digit in value if digit.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
PII_CASES = {
    "Write to jo [at] mail [dot] org today": "Write to [EMAIL] today",
    "Please call 415-555-0199 after six": "Please call [PHONE] after six",
    "My SSN is 219-09-9999.": "My SSN is [SSN].",
    "Pay into DE89 3704 0044 0532 0130 00 soon": "Pay into [IBAN] soon",
    'token = "9f86d081884c7d659a2feaa0c55ad015"': 'token = "[SECRET]"',
    "They were born on 1984-03-07 at home": "They were born on [BIRTHDATE] at home",
    "It goes to 12 Maple Street by post": "It goes to [ADDRESS] by post",
    "We met Dr. Orla Vexley and Mary Johnson there": "We met Dr. [NAME] and [NAME] there",
    "😀 a@b.org, 8.8.4.4, 4111 1111 1111 1111 or +49 30 901820": "😀 [EMAIL], [IP], [CARD] or [PHONE]",
}
NON_PII_TEXTS = [
    "Fixed in commit 9f86d081884c7d659a2feaa0c55ad015 on 2021-03-07.",
    "Licensed under the Apache License, Version 2.0, in New York City.",
    "Your order 90817263 weighs 12 kg; the Quick Brown Fox ran 1999 2004 times.",
    "Type 0000 0000 0000 0000 0000 into the form.",
]


def reference_spans(text):
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def classifier(spark, frame, data_dir):
    examples_df = frame(enumerate([*PII_CASES, *NON_PII_TEXTS]))
    return SpanClassifier.fit(
        read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .union(examples_df)
    )


def collect_redacted_texts(classifier, docs_df):
    return [
        row[0]
        for row in classifier.find(docs_df)
        .select(redact(col("text"), col("spans")))
        .collect()
    ]


def test_expectation_maximisation_recovers_reliabilities_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.6, 0.6, 0.6])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 5)) < true_reliabilities, labels, -labels) * (
        rng.random((50_000, 5)) < 0.8
    )
    patterns, pattern_indices, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    reliabilities, posteriors = estimate_reliabilities(patterns, counts)
    assert reliabilities == pytest.approx(true_reliabilities, abs=0.02)
    weights = fit_soft_labels(patterns.astype(float), posteriors, counts, np.zeros(5))
    assert sigmoid(patterns @ weights) == pytest.approx(posteriors, abs=0.01)
    is_positive = labels[:, 0] > 0
    assert (
        np.mean((posteriors[pattern_indices] > 0.5) == is_positive)
        > np.mean((votes.sum(axis=1) > 0) == is_positive) + 0.05
    )


def test_rule_based_spans_match_reference_regexes(frame, classifier):
    fragments = [
        *"0123456789..-- +@(",
        "a",
        "é😀",
        "4111111111111111",
        "255.",
        "256.",
        "0001.",
        "a@b.c",
        "+1 555 ",
    ]
    for row in classifier.find(
        frame(enumerate(random_texts(3000, fragments, 40)))
    ).collect():
        assert [
            (span.kind, span.start, span.end) for span in row.spans if span.certain
        ] == reference_spans(row.text)


def test_weak_supervision_redacts_pii_without_false_positives(frame, classifier):
    assert collect_redacted_texts(
        classifier, frame(enumerate([*PII_CASES, *NON_PII_TEXTS]))
    ) == [*PII_CASES.values(), *NON_PII_TEXTS]


def test_redaction_handles_nulls_duplicates_overlaps_and_long_inputs(frame, classifier):
    unchanged = [
        None,
        "",
        "a" * 300_000 + " @",
        "7" * 300_000,
        "1 " * 100_000,
        "+" * 100_000 + "1",
    ]
    texts = [
        *unchanged,
        "+1.2.3.4@a.bc!",
        "+1.2.3.4@a.bc!",
        "x@y" + ".z" * 50_000,
        "é😀 a@b.cd\n" * 10_000,
    ]
    docs_df = frame((None, text) for text in texts).withColumn("spans", lit(1))
    assert collect_redacted_texts(classifier, docs_df) == [
        *unchanged,
        "[EMAIL]!",
        "[EMAIL]!",
        "[EMAIL]",
        "é😀 [EMAIL]\n" * 10_000,
    ]


def test_empty_training_set_weights_labeling_functions_equally(frame):
    untrained = SpanClassifier.fit(frame([]))
    assert set(untrained.reliabilities.values()) == {0.8}
    assert collect_redacted_texts(untrained, frame([(1, "Ask Mary Johnson")])) == [
        "Ask [NAME]"
    ]


def test_job_computes_counts_and_digests_without_python_udfs_or_shuffle(
    spark, data_dir, documents
):
    result_df = find_personal_data(spark, data_dir)
    assert not re.search("Python|Exchange", get_physical_plan(result_df))
    for row, document in zip(sorted(result_df.collect()), documents, strict=True):
        spans = reference_spans(document["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(
            re.search(r"@|[0-9]{4}|[0-9]\.[0-9]+\.[0-9]|(?i:token) =", document["text"])
        )
