"""Language identification by minimum cross-entropy under per-language character n-gram models."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    expr,
    get,
    lit,
    percentile_approx,
    pmod,
    sha2,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from riskloom.functions.constants import constant
from riskloom.llm.batches import configure_python_tasks, iter_with_memory_cleanup
from riskloom.llm.expressions import let, text_or_empty
from riskloom.llm.kneser_ney import iter_ngram_chunks
from riskloom.llm.language_models import (
    TableBackedModels,
    BroadcastModels,
    build_models,
)
from riskloom.llm.rows import broadcast_if_small, unwrap_rows
from riskloom.operators.frames import collect_bounded
from riskloom.storage import checkpoint_as_parquet

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
CALIBRATION_FOLDS = 10
TEMPERATURES = (8.0, 4.0, 2.0, 1.0, 16.0, 32.0, 64.0)
# Text length at which the sampling variance of cross-entropy equals the variance between long texts.
NOISY_LENGTH = 200
# Always accept texts within this many bits of the median, even if the calibration set has very low variance.
MIN_TOLERANCE = 1.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one model per language, calibrated on held-out texts.

    ``usual_bits`` is each language's median cross-entropy, ``tolerance`` is the excess over that median above
    which texts are rejected, and ``temperature`` scales the softmax that converts code lengths to probabilities.
    """

    languages: Sequence[str]
    models: BroadcastModels | TableBackedModels
    usual_bits: Sequence[float | None] = ()
    tolerance: float = MIN_TOLERANCE
    temperature: float = TEMPERATURES[0]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        false_rejection_rate: float = 0.001,
        broadcast_bytes: int = 32 << 20,
    ):
        """Train on the full ``text`` of every row with a ``lang`` and at least one letter, including duplicates.

        No n-grams are pruned. ``broadcast_bytes`` is the approximate limit on model data held by each task; it
        affects the query plan but not the results. For calibration, 10% of the texts are first held out, keeping
        duplicates in the same split. The threshold is set to reject at most ``false_rejection_rate`` of the
        correctly classified held-out texts. This rate applies only to unseen texts; use
        ``drop_unknown_languages`` to filter the training data itself.
        """
        configure_python_tasks(labelled_df.sparkSession)
        texts_df = labelled_df.select(
            col("lang").cast("string"), text_or_empty("text").alias("text")
        ).dropna()
        texts_df = texts_df.withColumn(
            "calibrates", pmod(xxhash64("text"), lit(CALIBRATION_FOLDS)) == 0
        )
        counts_df = _compute_ngram_counts(texts_df)
        language_rows = collect_bounded(
            counts_df.select("lang").distinct(), MAX_LANGUAGES, "the list of languages"
        )
        languages = sorted(row.lang for row in language_rows)

        def train_models(count_col: str) -> BroadcastModels | TableBackedModels:
            train_counts_df = counts_df.select(
                "lang", "ngram", col(count_col).alias("count")
            ).filter("count > 0")
            return build_models(train_counts_df, languages, broadcast_bytes)

        calibrated = cls(languages, train_models("trial_count"))._calibrated(
            texts_df.filter("calibrates"), false_rejection_rate
        )
        return replace(calibrated, models=train_models("count"))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its probability ``score``, its ``cross_entropy`` in bits and a ``rejected`` flag.

        Only ``text`` is read, and there is no shuffle if the models are small enough to broadcast. Ties are broken
        by language name. A text is rejected if even its best language exceeds the tolerance. Texts that are null or
        have no letters, and all texts if there was no training data, are rejected as ``und`` with score 0 and null
        cross-entropy. Duplicate rows and other columns are preserved; columns named like an output are overwritten.
        """
        scores = col("score")
        predicted_language = get(
            constant(list(self.languages), "array<string>"),
            _best_language_index(scores),
        )
        return self.models.with_fit(docs, "score").withColumns(
            {
                "lang_pred": coalesce(predicted_language, lit(UNDETERMINED)),
                "score": coalesce(_confidence(scores, self.temperature), lit(0.0)),
                "cross_entropy": array_min(scores.bits),
                "rejected": scores.isNull()
                | coalesce(self._excess(scores) > self.tolerance, lit(False)),
            }
        )

    def _excess(self, scores: Column) -> Column:
        """Return the bits above the best language's median, scaled down for short texts, or null if it has no median."""
        return _excess_bits(scores, self.usual_bits)

    def _calibrated(
        self, held_out_df: DataFrame, false_rejection_rate: float
    ) -> LanguageIdentifier:
        scores = col("fit")
        is_correct = get(
            constant(list(self.languages), "array<string>"),
            _best_language_index(scores),
        ) == col("lang")
        scored_df = checkpoint_as_parquet(
            self.models.with_fit(held_out_df, "fit").select("lang", "fit")
        ).dropna()

        medians_df = (
            scored_df.filter(is_correct)
            .groupBy("lang")
            .agg(percentile_approx(array_min(scores.bits), 0.5))
        )
        medians = dict(
            collect_bounded(medians_df, MAX_LANGUAGES, "the list of languages")
        )
        identifier = replace(
            self, usual_bits=[medians.get(language) for language in self.languages]
        )

        # Platt's soft targets prevent overconfidence when the held-out set is small and has no misclassifications.
        target = when(is_correct, 1 - 1 / (scored_df.count() + 2)).otherwise(0)
        quantile, *brier_scores = scored_df.agg(
            percentile_approx(
                when(is_correct, identifier._excess(scores)), 1 - false_rejection_rate
            ),
            *(
                zeroifnull(avg((_confidence(scores, candidate) - target) ** 2))
                for candidate in TEMPERATURES
            ),
        ).first()
        temperature = TEMPERATURES[brier_scores.index(min(brier_scores))]
        return replace(
            identifier,
            tolerance=max(quantile or 0, MIN_TOLERANCE),
            temperature=temperature,
        )


def drop_unknown_languages(
    docs: DataFrame,
    false_rejection_rate: float = 0.001,
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Keep the full rows whose ``text`` matches a language learned from the other rows and their ``lang`` labels.

    A model scores its own training texts well, even outliers, so scoring is out-of-fold: texts are split into
    folds, keeping exact duplicates together, and each fold is scored by models trained on the others. Texts that
    are null or have no letters are dropped, as are all rows if none is labelled. The arguments are the same as for
    ``LanguageIdentifier.fit``. ``docs`` is scanned once to count n-grams, once to filter and once per fold, so each
    task holds only one fold's models and no text is persisted.
    """
    configure_python_tasks(docs.sparkSession)
    wrapped_df = docs.select(
        struct("*").alias("row"),
        col("lang").cast("string"),
        text_or_empty("text").alias("text"),
    )
    wrapped_df = wrapped_df.withColumn(
        "fold", pmod(xxhash64("text"), lit(CALIBRATION_FOLDS))
    )
    counts_df = _compute_fold_counts(wrapped_df.drop("row").dropna())
    language_rows = collect_bounded(
        counts_df.select("lang").distinct(), MAX_LANGUAGES, "the list of languages"
    )
    languages = sorted(row.lang for row in language_rows)

    text_key = unhex(sha2("text", 256)).alias("text_key")
    fold_dfs = []
    for fold in range(CALIBRATION_FOLDS):
        train_counts_df = counts_df.select(
            "lang", "ngram", col(f"without_{fold}").alias("count")
        ).filter("count > 0")
        models = build_models(train_counts_df, languages, broadcast_bytes)
        fold_dfs.append(
            models.with_fit(wrapped_df.filter(col("fold") == fold), "fit").select(
                text_key, "lang", "fit"
            )
        )
    scored_df = checkpoint_as_parquet(reduce(DataFrame.unionByName, fold_dfs))
    rejected_df = (
        scored_df.filter(_is_rejected(scored_df, languages, false_rejection_rate))
        .select("text_key")
        .distinct()
    )
    return unwrap_rows(
        wrapped_df.select("row", text_key).join(
            broadcast_if_small(rejected_df), "text_key", "anti"
        )
    )


def _is_rejected(
    scored_df: DataFrame, languages: Sequence[str], false_rejection_rate: float
) -> Column:
    """Return whether a held-out ``fit`` is null or exceeds the tolerance calibrated on correctly classified texts.

    An outlier can match its label by chance and inflate the tolerance enough to be accepted, so texts whose
    excess is greater than the overall median cross-entropy are excluded from calibration. A language with no
    correctly classified texts falls back to the overall median.
    """
    scores = col("fit")
    is_correct = get(
        constant(list(languages), "array<string>"), _best_language_index(scores)
    ) == col("lang")
    correct_df = scored_df.filter(is_correct)
    median = percentile_approx(array_min(scores.bits), 0.5)
    medians = dict(
        collect_bounded(
            correct_df.rollup("lang").agg(median),
            MAX_LANGUAGES + 1,
            "the list of languages",
        )
    )
    if not medians:
        return scores.isNull()
    overall_median = medians[None]
    excess = _excess_bits(
        scores, [medians.get(language, overall_median) for language in languages]
    )
    quantile = (
        correct_df.filter(excess <= overall_median)
        .agg(percentile_approx(excess, 1 - false_rejection_rate))
        .first()[0]
    )
    return scores.isNull() | (excess > max(quantile, MIN_TOLERANCE))


def _excess_bits(scores: Column, median_bits: Sequence[float | None]) -> Column:
    baseline = get(
        constant(list(median_bits), "array<double>"), _best_language_index(scores)
    )
    return (array_min(scores.bits) - baseline) / sqrt(1 + NOISY_LENGTH / scores.length)


def _best_language_index(scores: Column) -> Column:
    return (array_position(scores.bits, array_min(scores.bits)) - 1).cast("int")


def _confidence(scores: Column, temperature: float) -> Column:
    def sum_odds(min_bits: Column) -> Column:
        odds = transform(
            scores.bits,
            lambda bits: F.pow(2, (min_bits - bits) * scores.length / temperature),
        )
        return aggregate(odds, lit(0.0), lambda acc, x: acc + x)

    return 1 / let(array_min(scores.bits), sum_odds)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_with_memory_cleanup(batches):
        texts_by_group = defaultdict(list)
        for language, text, split in zip(*batch.to_pydict().values()):
            texts_by_group[language, split].append(text)
        for (language, split), texts in texts_by_group.items():
            for keys, _, _ in iter_ngram_chunks(texts):
                ngrams, counts = pc.value_counts(keys.view(np.int64)).flatten()
                group_columns = [
                    pa.repeat(value, len(ngrams)) for value in (language, split)
                ]
                yield pa.record_batch(
                    [*group_columns, ngrams, counts],
                    ["lang", batch.schema.names[-1], "ngram", "count"],
                )


def _compute_ngram_counts(texts_df: DataFrame) -> DataFrame:
    """Count n-grams per language: ``count`` covers all texts and ``trial_count`` excludes the calibration set."""
    return checkpoint_as_parquet(
        texts_df.mapInArrow(
            _count_ngrams, "lang string, calibrates boolean, ngram long, count long"
        )
        .groupBy("lang", "ngram")
        .agg(
            F.sum("count").alias("count"),
            F.sum(expr("if(calibrates, 0, count)")).alias("trial_count"),
        )
    )


def _compute_fold_counts(texts_df: DataFrame) -> DataFrame:
    """Count n-grams per language, leaving out each fold in turn: ``without_0``, ``without_1`` and so on."""
    out_of_fold_sums = (
        expr(f"sum(if(fold = {fold}, 0, count)) AS without_{fold}")
        for fold in range(CALIBRATION_FOLDS)
    )
    partial_counts_df = texts_df.mapInArrow(
        _count_ngrams, "lang string, fold long, ngram long, count long"
    )
    return checkpoint_as_parquet(
        partial_counts_df.groupBy("lang", "ngram").agg(*out_of_fold_sums)
    )
