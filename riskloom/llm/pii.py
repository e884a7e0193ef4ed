"""PII detection and redaction by weak supervision, implemented as Spark expressions.

Detectors propose spans, and regex, gazetteer and context labelers vote on them. A single aggregation counts
the vote patterns across the corpus. From these counts, expectation-maximisation estimates each labeler's
reliability, and the resulting soft labels train the classifier that accepts or rejects each span.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_prepend,
    concat,
    element_at,
    floor,
    greatest,
    inline_outer,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

from riskloom.functions.constants import constant
from riskloom.llm.expressions import let, prefix_scan, text_or_empty
from riskloom.llm.pii_detectors import DETECTORS
from riskloom.llm.pii_labelers import LABELERS, SPAN_FEATURES, candidates, evidence
from riskloom.llm.weak_supervision import (
    PRIOR_RELIABILITY,
    estimate_reliabilities,
    fit_soft_labels,
    logit,
)

# The absence of supporting votes is modelled as an extra labeler that votes negative.
LABELER_SPECS = (
    *((labeler.name, labeler.family, labeler.vote) for labeler in LABELERS),
    ("unsupported", "default", -1),
)
CHUNK_CHARS = 512


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic regression model with a bias per detector and a weight per evidence feature."""

    reliabilities: Mapping[str, float]
    biases: Sequence[float]
    weights: Sequence[float]

    @classmethod
    def fit(cls, docs: DataFrame) -> SpanClassifier:
        """Fit on all candidate spans in ``text``. If there are none, all labelers are weighted equally.

        Only the distinct patterns are collected: at most one per detector and combination of evidence.
        """
        observations = transform(
            let(text_or_empty("text"), candidates),
            lambda span: struct(
                span.detector.alias("detector"), evidence(span).alias("evidence")
            ),
        )
        pattern_counts = (
            docs.select(inline_outer(observations))
            .groupBy("detector", "evidence")
            .count()
            .dropna()
        )
        patterns = sorted(pattern_counts.collect())
        counts = np.array([pattern["count"] for pattern in patterns], float)
        evidence_matrix = np.array(
            [pattern.evidence for pattern in patterns], float
        ).reshape(-1, len(LABELER_SPECS) + len(SPAN_FEATURES))
        names, _, votes = zip(*LABELER_SPECS)
        reliabilities, soft_labels = estimate_reliabilities(
            evidence_matrix[:, : len(LABELER_SPECS)] * votes, counts
        )

        # Pool votes by family and polarity so the classifier must generalise beyond individual labelers.
        group_keys = [(family, vote) for _, family, vote in LABELER_SPECS] + [
            (feature, 0) for feature in SPAN_FEATURES
        ]
        groups = list(dict.fromkeys(group_keys))
        pooling_matrix = np.array(
            [[key == group for group in groups] for key in group_keys], float
        )
        features = np.hstack(
            [
                np.eye(len(DETECTORS))[[pattern.detector for pattern in patterns]],
                evidence_matrix @ pooling_matrix,
            ]
        )
        prior = logit(PRIOR_RELIABILITY) * np.array(
            [0] * len(DETECTORS) + [vote for _, vote in groups]
        )
        biases, weights = np.split(
            fit_soft_labels(features, soft_labels, counts, prior), [len(DETECTORS)]
        )
        return cls(
            dict(zip(names, reliabilities.tolist())),
            biases.tolist(),
            (pooling_matrix @ weights).tolist(),
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Add a ``spans`` column with the ``start``, ``end``, ``kind`` and ``certain`` of each PII span in ``text``.

        Offsets are in code points, with an exclusive end. Spans are ordered by start and then by kind. Spans
        from detectors marked ``certain`` are always kept; any other is kept if the classifier accepts it and no
        earlier span covers it. A null or empty text has no spans. Rows, including duplicates, are processed
        independently without a shuffle. Other columns are preserved; an existing ``spans`` column is replaced.
        """
        kind_names = [detector.kind for detector in DETECTORS]
        kinds = constant(kind_names, "array<string>")
        ranks = constant([*map(kind_names.index, kind_names)], "array<int>")
        is_certain = constant(
            [detector.certain for detector in DETECTORS], "array<boolean>"
        )

        def to_sortable_span(span: Column) -> Column:
            return struct(
                span.start.alias("start"),
                ranks[span.detector].alias("rank"),
                span.end.alias("end"),
                kinds[span.detector].alias("kind"),
                is_certain[span.detector].alias("certain"),
            )

        def drop_covered_spans(spans: Column) -> Column:
            def keep_or_null(span: Column, prev_max_end: Column) -> Column:
                return when(
                    span.certain | (span.end > prev_max_end), span.dropFields("rank")
                )

            return array_compact(zip_with(spans, _running_max_end(spans), keep_or_null))

        candidate_spans = let(text_or_empty("text"), candidates)
        accepted_spans = F.filter(
            candidate_spans,
            lambda span: is_certain[span.detector] | (self._margin(span) > 0),
        )
        return docs.withColumn(
            "spans",
            let(
                sort_array(transform(accepted_spans, to_sortable_span)),
                drop_covered_spans,
            ),
        )

    def _margin(self, span: Column) -> Column:
        terms = zip_with(
            evidence(span),
            constant(self.weights, "array<double>"),
            lambda flag, weight: flag.cast("int") * weight,
        )
        return aggregate(
            terms,
            constant(self.biases, "array<double>")[span.detector],
            lambda acc, x: acc + x,
        )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(
        array_prepend(transform(spans, lambda span: span.end), 0), greatest
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a tag such as ``[EMAIL]``. Overlapping spans are merged under the first span's tag."""

    def replace_spans(context: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Spark locates a code point by scanning from the start of the string, so the text is split into chunks.
            first_chunk = floor(start / CHUNK_CHARS).cast("int")
            chunks = F.slice(
                context.chunks,
                first_chunk + 1,
                floor(end / CHUNK_CHARS).cast("int") - first_chunk + 1,
            )
            return substr(array_join(chunks, ""), start % CHUNK_CHARS + 1, end - start)

        def redact_span(span: Column, prev_max_end: Column) -> Column:
            tag = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.start >= prev_max_end,
                concat(slice_text(prev_max_end, span.start), tag),
            )

        suffix = slice_text(
            element_at(context.covered, -1), size(context.chunks) * CHUNK_CHARS
        )
        return concat(
            array_join(zip_with(spans, context.covered, redact_span), ""), suffix
        )

    chunks = regexp_extract_all(
        text_or_empty(text), lit(f"(?s).{{1,{CHUNK_CHARS}}}+"), 0
    )
    context = struct(chunks.alias("chunks"), _running_max_end(spans).alias("covered"))
    return when(size(spans) > 0, let(context, replace_spans)).otherwise(text)
