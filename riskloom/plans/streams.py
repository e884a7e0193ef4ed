"""Jobs that replay a stored table through a streaming query and return the query's output.

The query is stopped and restarted between deliveries. To process a live directory instead, start
the same queries from ``riskloom.streaming`` with a trigger interval.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.models import logistic
from riskloom.models.linear import PROBABILITY_COLUMN
from riskloom.operators.summaries import history_statistics, summarize_history
from riskloom.plans.features import build_portfolio_features
from riskloom.plans.scoring import load_scored_portfolio
from riskloom.schemas import (
    APPLICATIONS,
    CSV_DELIVERIES,
    INSTALLMENTS,
    KEY,
    LABEL,
    REQUESTS,
)
from riskloom.sources import artifacts
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.tables import read_history_tables, read_table, write_table
from riskloom.storage import resolve_output_dir
from riskloom.streaming import monitoring, scoring
from riskloom.streaming.loading import start_csv_loading
from riskloom.streaming.running import replay, start_upserts

__all__ = [
    "score_requests_stream",
    "stream_tree_scores",
    "stream_model_rollover",
    "stream_csv_applications",
    "stream_installments_summary",
    "stream_latest_score",
    "stream_hourly_monitor",
    "stream_score_drift",
]

log = logging.getLogger(__name__)

ROLLOVER_DAYS = 7

# Columns for spot-checking that types, quoting and nulls were parsed correctly.
APPLICATION_OVERVIEW_COLUMNS = (
    "file_id",
    KEY,
    LABEL,
    "name_contract_type",
    "name_type_suite",
    "name_housing_type",
    "organization_type",
    "cnt_children",
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "amt_goods_price",
    "days_employed",
    "ext_source_3",
    "car_age_years",
    "officer_note",
)


def score_requests_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score requests as they arrive. The output matches the batch job, even across restarts."""
    output_dir = resolve_output_dir(spark, output_dir)
    model = artifacts.read_linear_model(spark, model_dir or data_dir)
    start_query = partial(scoring.start_scoring, model=model, output_dir=output_dir)
    replay(read_table(spark, data_dir, REQUESTS), output_dir, start_query)
    return scoring.read_scores(
        spark, output_dir, f"request_id bigint, {PROBABILITY_COLUMN} double"
    )


def stream_tree_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each incoming request once using the saved tree ensemble and the applicant's stored history."""
    output_dir = resolve_output_dir(spark, output_dir)
    ensemble = artifacts.read_trees(spark, model_dir or data_dir)
    statistics_df = history_statistics(read_history_tables(spark, data_dir))
    history_df = write_table(statistics_df, output_dir, "history_statistics")
    start_query = partial(
        scoring.start_tree_scoring,
        history=history_df,
        ensemble=ensemble,
        output_dir=output_dir,
    )
    replay(read_table(spark, data_dir, REQUESTS), output_dir, start_query)
    schema = (
        f"request_id bigint, {KEY} bigint, margin double, {PROBABILITY_COLUMN} double"
    )
    return scoring.read_scores(spark, output_dir, schema)


def stream_model_rollover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score with the deployed model until the last week of requests, then restart with a retrained model.

    If the training data lacks either class, retraining is skipped and the deployed model stays live.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    registry = f"{output_dir}/models"
    requests_df = read_table(spark, data_dir, REQUESTS)
    (cutover_time,) = requests_df.selectExpr(
        f"string(max(requested_at) - INTERVAL {ROLLOVER_DAYS} DAYS)"
    ).first()
    is_before_cutover = col("requested_at") < lit(cutover_time).cast("timestamp_ntz")
    start_query = partial(
        scoring.start_versioned_scoring, registry=registry, output_dir=output_dir
    )

    deployed_model = artifacts.read_linear_model(spark, model_dir or data_dir)
    artifacts.publish_version(spark, deployed_model, registry, 1)
    replay(
        requests_df.filter(is_before_cutover),
        output_dir,
        start_query,
        deliveries=1,
        name="before",
    )

    training_df = logistic.build_labelled_inputs(
        build_portfolio_features(spark, data_dir), deployed_model.features
    )
    fit_result = logistic.fit_linear_model(training_df, deployed_model.features)
    if fit_result is None:
        log.warning(
            "refitting needs both defaults and non-defaults; version 1 stays live"
        )
    else:
        artifacts.publish_version(spark, fit_result[0], registry, 2)
    replay(
        requests_df.filter(~is_before_cutover),
        output_dir,
        start_query,
        deliveries=1,
        name="after",
    )
    schema = f"request_id bigint, model_version int, {PROBABILITY_COLUMN} double"
    return scoring.read_scores(spark, output_dir, schema)


def stream_csv_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each incoming application CSV file into a typed table exactly once."""
    output_dir = resolve_output_dir(spark, output_dir)
    start_query = partial(start_csv_loading, table=APPLICATIONS, output_dir=output_dir)
    replay(
        read_table(spark, data_dir, CSV_DELIVERIES).filter(
            col("table_name") == APPLICATIONS
        ),
        output_dir,
        start_query,
    )
    return read_table(spark, output_dir, APPLICATIONS).select(
        *APPLICATION_OVERVIEW_COLUMNS
    )


def _materialize_aggregate(
    df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    output_dir: str | None,
    table_name: str,
    key: str,
) -> DataFrame:
    """Aggregate ``df`` as a stream, upsert the results into ``table_name`` and return that table."""
    output_dir = resolve_output_dir(df.sparkSession, output_dir)
    table = KeyedTable(df.sparkSession, f"{output_dir}/{table_name}", [key])
    replay(
        df,
        output_dir,
        lambda stream_df: start_upserts(aggregate(stream_df), table, output_dir),
    )
    return table.read()


def stream_installments_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each applicant's payment statistics as payments arrive."""
    payments_df = read_table(spark, data_dir, INSTALLMENTS)
    aggregate = partial(summarize_history, INSTALLMENTS)
    return _materialize_aggregate(
        payments_df, aggregate, output_dir, "installments_summary", KEY
    )


def stream_latest_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Maintain a table of the latest score for each known applicant."""
    aggregate = partial(
        monitoring.latest_scores,
        model=artifacts.read_linear_model(spark, model_dir or data_dir),
    )
    return _materialize_aggregate(
        read_table(spark, data_dir, REQUESTS),
        aggregate,
        output_dir,
        "latest_scores",
        KEY,
    )


def stream_hourly_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Maintain a table of hourly request counts, rejection counts and default probability statistics."""
    aggregate = partial(
        monitoring.hourly_traffic,
        model=artifacts.read_linear_model(spark, model_dir or data_dir),
    )
    return _materialize_aggregate(
        read_table(spark, data_dir, REQUESTS),
        aggregate,
        output_dir,
        "hourly",
        "hour_start",
    )


def stream_score_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Maintain a table of daily score drift (PSI) against the portfolio baseline, with alert flags."""
    baseline = monitoring.band_shares(load_scored_portfolio(spark, data_dir, model_dir))
    model = artifacts.read_linear_model(spark, model_dir or data_dir)
    aggregate = partial(monitoring.daily_drift, model=model, baseline=baseline)
    return _materialize_aggregate(
        read_table(spark, data_dir, REQUESTS),
        aggregate,
        output_dir,
        "daily_drift",
        "request_day",
    )
