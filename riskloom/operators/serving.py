"""Scoring steps shared by batch and streaming jobs, so that both produce the same scores."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, map_filter, when

from riskloom.functions.constants import lookup_position
from riskloom.functions.numeric import sigmoid
from riskloom.models import trees
from riskloom.models.levels import Levels
from riskloom.models.linear import PROBABILITY_COLUMN, LinearModel
from riskloom.models.trees import Ensemble
from riskloom.operators.encoding import indicator_name
from riskloom.operators.enrichment import enrich_requests
from riskloom.operators.frames import cached
from riskloom.operators.validation import check_requests, is_valid, drop_valid_bodies
from riskloom.schemas import KEY
from riskloom.session import ship_package
from riskloom.sources.requests import lineage_columns, write_json_lines


def with_request_scores(requests: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``errors`` and, for the valid requests, the logistic model's default probability."""
    probability = when(is_valid(), model.score_request())
    return (
        check_requests(requests)
        .withColumn(PROBABILITY_COLUMN, probability)
        .drop("numbers", "texts")
    )


def deduplicate_requests(df: DataFrame) -> DataFrame:
    """Deduplicate redelivered requests by ``request_id``. Apply to narrow results to avoid shuffling bodies.

    Spark deduplicates map-side in batch queries but not in streaming ones, where a client stuck in a
    retry loop would overload one task. Streams are therefore deduplicated per Arrow batch before the shuffle.
    """
    if df.isStreaming:
        ship_package(df.sparkSession)
        df = df.mapInArrow(_deduplicate_batches, df.schema)
    return df.dropDuplicates(["request_id"])


def validate_and_deduplicate(requests: DataFrame, features: Sequence[str]) -> DataFrame:
    """Validate and deduplicate requests, dropping valid bodies and unused text fields before the shuffle."""
    feature_lookup = dict.fromkeys(features, 0)

    def is_used(name: Column, text: Column) -> Column:
        return coalesce(
            lookup_position(name, feature_lookup),
            lookup_position(indicator_name(name, text), feature_lookup),
        ).isNotNull()

    validated_df = drop_valid_bodies(check_requests(requests))
    return deduplicate_requests(
        validated_df.withColumn("texts", map_filter("texts", is_used))
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["request_id"]
        yield batch.take(pc.index_in(ids.unique(), ids))


def with_tree_scores(features: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Add the ensemble's ``margin`` and default probability to a feature table."""
    margin = trees.margin(
        features.sparkSession, ensemble, trees.build_input_struct(features, ensemble)
    )
    return features.select("*", margin).withColumn(
        PROBABILITY_COLUMN, sigmoid(col("margin"))
    )


def request_tree_scores(
    valid: DataFrame,
    history: DataFrame,
    ensemble: Ensemble,
    levels: Levels | None = None,
) -> DataFrame:
    """Score valid requests with a tree ensemble and their applicants' history statistics.

    If the training ``levels`` are given, unseen categorical values are treated as missing.
    """
    lineage_cols = lineage_columns(valid, KEY)
    inputs_df = enrich_requests(valid, history).select(
        *lineage_cols, trees.request_inputs(ensemble).alias("inputs")
    )
    if levels:
        inputs_df = trees.nullify_unseen_levels(inputs_df, levels, "request_id")
    scored_df = inputs_df.select(
        *lineage_cols, trees.margin(valid.sparkSession, ensemble, col("inputs"))
    )
    return scored_df.withColumn(PROBABILITY_COLUMN, sigmoid(col("margin")))


def write_scores_and_quarantine(
    validated_df: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    output_dir: str,
    batch_id: int | None = None,
) -> DataFrame:
    """Write invalid requests to ``quarantine``, and valid requests scored by ``score_fn`` to ``scores``.

    Bodies are parsed once for both outputs. Each streaming micro-batch overwrites its own subfolders,
    so retrying it after a failure is idempotent. Returns the written scores.
    """
    subfolder = "" if batch_id is None else f"/batch={batch_id}"
    with cached(drop_valid_bodies(validated_df)) as cached_df:
        invalid_df = cached_df.filter(~is_valid()).select(
            *lineage_columns(cached_df, "requested_at", KEY), "body", "errors"
        )
        write_json_lines(invalid_df, f"{output_dir}/quarantine{subfolder}")
        scores = score_fn(cached_df.filter(is_valid()))
        return write_json_lines(scores, f"{output_dir}/scores{subfolder}")
