"""Spark expressions that extract candidate PII spans and apply labeling functions to them."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    flatten,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from riskloom.llm.expressions import let, prefix_scan
from riskloom.llm.pii_detectors import NEGATIVE_CUE_PATTERN, DETECTORS, Detector

CONTEXT_CHARS = 48
# Typical placeholder values: a single repeated digit or letter, or ascending digits.
PLACEHOLDER_PATTERN = r"^\W*+(\w)(?:\W*+\1)++\W*+$|01234567|12345678|(?i:x{6})"
# An email address, an international phone number or an IP address.
OTHER_PII_PATTERN = r"\w@[\w-]+\.\w|\+[0-9][ ().0-9-]{8}|(?:[0-9]{1,3}\.){3}[0-9]"


def candidates(text: Column) -> Column:
    """Return the candidate spans from all detectors, each with its ``value`` and ``before``/``after`` context.

    ``start`` and ``end`` are code point offsets, computed as a prefix sum of the match and gap lengths.
    """

    def run_detector(detector_index: int, detector: Detector) -> Column:
        def with_gaps(values: Column) -> Column:
            gaps = split(text, detector.pattern).alias("gaps")
            return when(
                size(values) > 0,
                struct(
                    lit(detector_index).alias("detector"), values.alias("values"), gaps
                ),
            )

        return let(regexp_extract_all(text, lit(detector.pattern), 0), with_gaps)

    def to_spans(result: Column) -> Column:
        values, gaps = result["values"], result["gaps"]
        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            prefix_scan(lengths, lambda a, b: a + b),
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                result.detector.alias("detector"),
                values[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    by_prefilter: dict[str, list[Column]] = {}
    for detector_index, detector in enumerate(DETECTORS):
        by_prefilter.setdefault(detector.needs, []).append(
            run_detector(detector_index, detector)
        )
    groups = (
        when(text.rlike(prefilter), array(*group)).otherwise(array())
        for prefilter, group in by_prefilter.items()
    )
    spans = flatten(transform(array_compact(concat(*groups)), to_spans))
    return F.filter(
        spans,
        lambda span: _check_detector_field(
            span, "valid", lambda is_valid: is_valid(span.value), True
        ),
    )


def _check_detector_field(
    span: Column, field: str, predicate: Callable, default: bool = False
) -> Column:
    """Apply ``predicate`` to ``field`` of the span's detector, or return ``default`` if the field is unset."""
    cases = (
        when(span.detector == detector_index, predicate(field_value))
        for detector_index, detector in enumerate(DETECTORS)
        if (field_value := getattr(detector, field))
    )
    return coalesce(*cases, lit(default))


def _make_pattern_matcher(
    field: str, span_field: str = "value"
) -> Callable[[Column], Column]:
    return lambda span: _check_detector_field(
        span, field, lambda pattern: span[span_field].rlike(f"(?iu){pattern}")
    )


class Labeler(NamedTuple):
    """A labeling function that emits ``vote`` (1 for PII, -1 for non-PII) if ``fires`` is true, else abstains."""

    name: str
    family: str
    vote: int
    fires: Callable[[Column], Column]


LABELERS = (
    Labeler("canonical format", "regex", 1, _make_pattern_matcher("canonical")),
    Labeler(
        "checksum",
        "regex",
        1,
        lambda span: _check_detector_field(
            span, "checksum", lambda is_valid: is_valid(span.value)
        ),
    ),
    Labeler("filler", "regex", -1, lambda span: span.value.rlike(PLACEHOLDER_PATTERN)),
    Labeler("listed start", "gazetteer", 1, _make_pattern_matcher("listed_start")),
    Labeler("listed end", "gazetteer", 1, _make_pattern_matcher("listed_end")),
    Labeler("public", "gazetteer", -1, _make_pattern_matcher("public")),
    Labeler("cue", "context", 1, _make_pattern_matcher("cue", "before")),
    Labeler(
        "neighbour",
        "context",
        1,
        lambda span: concat(span.before, span.after).rlike(OTHER_PII_PATTERN),
    ),
    Labeler(
        "counter cue",
        "context",
        -1,
        lambda span: span.before.rlike(f"(?iu){NEGATIVE_CUE_PATTERN}"),
    ),
)

# Additional span features for the classifier. The labelers do not use them.
SPAN_FEATURES: dict[str, Callable[[Column], Column]] = {
    "long": lambda span: span.end - span.start >= 20,
    "grouped": lambda span: span.value.rlike("[ .-]"),
    "assigned": lambda span: span.before.rlike("""[:=][ "']*$"""),
    "ends line": lambda span: span.after.rlike(r"^\W?(?:\n|$)"),
}


def evidence(span: Column) -> Column:
    """Return a boolean array: whether each labeler fired, whether no positive labeler fired, and each span feature."""

    def append_features(fired: Column) -> Column:
        has_positive_vote = greatest(
            *(fired[i] for i, labeler in enumerate(LABELERS) if labeler.vote > 0)
        )
        return concat(
            fired,
            array(
                ~has_positive_vote,
                *(feature(span) for feature in SPAN_FEATURES.values()),
            ),
        )

    return let(array(*(labeler.fires(span) for labeler in LABELERS)), append_features)
