"""Streaming queries that append request scores to ``scores`` and invalid requests to ``quarantine``.

Queries that deduplicate requests track request IDs in Spark's state store. Duplicates can arrive
arbitrarily late, so no watermark is used.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from riskloom.models.levels import Levels
from riskloom.models.linear import PROBABILITY_COLUMN, LinearModel
from riskloom.models.trees import Ensemble, get_split_features
from riskloom.operators.serving import (
    validate_and_deduplicate,
    deduplicate_requests,
    request_tree_scores,
    with_request_scores,
    write_scores_and_quarantine,
)
from riskloom.operators.validation import drop_valid_bodies
from riskloom.sources.artifacts import read_latest_version
from riskloom.sources.requests import lineage_columns
from riskloom.streaming.running import start_stream


def start_scoring(
    requests: DataFrame,
    model: LinearModel,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score every incoming row with the logistic model. The query is stateless and does not deduplicate."""
    scored = with_request_scores(requests, model)
    return _start_scoring_query(
        scored,
        lambda valid: valid.select(*lineage_columns(valid), PROBABILITY_COLUMN),
        output_dir,
        interval,
    )


def start_versioned_scoring(
    requests: DataFrame, registry: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Score each distinct request with the latest model version published at startup.

    Restart the query to deploy a new version. Each score records its model version.
    """
    version, model = read_latest_version(requests.sparkSession, registry)
    columns = [
        *lineage_columns(requests),
        lit(version).alias("model_version"),
        PROBABILITY_COLUMN,
    ]
    scored = deduplicate_requests(
        drop_valid_bodies(with_request_scores(requests, model))
    )
    return _start_scoring_query(
        scored, lambda valid: valid.select(*columns), output_dir, interval
    )


def start_tree_scoring(
    requests: DataFrame,
    history: DataFrame,
    ensemble: Ensemble,
    output_dir: str,
    interval: str | None = None,
    levels: Levels | None = None,
) -> StreamingQuery:
    """Score each distinct request with a tree ensemble and precomputed history statistics."""
    score_fn = partial(
        request_tree_scores, history=history, ensemble=ensemble, levels=levels
    )
    return _start_scoring_query(
        validate_and_deduplicate(requests, get_split_features(ensemble)),
        score_fn,
        output_dir,
        interval,
    )


def _start_scoring_query(
    validated_df: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    output_dir: str,
    interval: str | None,
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_scores_and_quarantine(batch_df, score_fn, output_dir, batch_id)

    return start_stream(validated_df, write_batch, output_dir, interval)


def read_scores(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """Read all scores that a scoring query has written so far."""
    return spark.read.schema(schema).json(f"{output_dir}/scores").drop("batch")
