"""Jobs that incrementally update stored history aggregates and scores as new loads arrive."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    desc,
    lit,
    struct,
    to_json,
    xxhash64,
)

from riskloom.models.linear import PROBABILITY_COLUMN, LinearModel
from riskloom.operators import summaries
from riskloom.operators.features import build_unpruned_features
from riskloom.operators.frames import collect_bounded
from riskloom.operators.joins import fits_broadcast
from riskloom.schemas import APPLICATIONS, HISTORY_TABLES, KEY, LOAD_DATE
from riskloom.sources.artifacts import read_linear_model
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.tables import read_history_tables, read_loan_tables
from riskloom.storage import checkpoint, resolve_output_dir

__all__ = [
    "refresh_history_features",
    "rescore_after_load",
]

MAX_LOADS = 100_000

_LAST_LOAD_AGGREGATE = summaries.PartialAggregate(
    "last_loaded_on", f"max({LOAD_DATE})", "max"
)


def _union_history_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (tables[table].select(KEY, LOAD_DATE) for table in HISTORY_TABLES),
    )


def _filter_history_tables(
    tables: Mapping[str, DataFrame], condition: Column
) -> dict[str, DataFrame]:
    return {
        **tables,
        **{table: tables[table].filter(condition) for table in HISTORY_TABLES},
    }


def open_history_store(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Open the history feature table. ``parts`` holds the partial aggregates that later loads merge into."""
    return KeyedTable(spark, f"{base_dir}/history_features", [KEY])


def apply_load(
    store: KeyedTable, tables: Mapping[str, DataFrame], load_date: date
) -> bool:
    """Merge one load into the stored aggregates. Return False if it was already applied.

    Reads only that load's history rows and upserts only the applicants it contains.
    """
    batch_id = load_date.isoformat()
    applied_batches = store.applied_batches()
    if batch_id in applied_batches:
        return False
    aggregates = summaries.list_partial_aggregates([_LAST_LOAD_AGGREGATE])
    partials_df = summaries.compute_history_partials(
        _filter_history_tables(tables, col(LOAD_DATE) == batch_id),
        [_LAST_LOAD_AGGREGATE],
    )
    if applied_batches:
        incoming_df = checkpoint(partials_df)
        existing_df = store.rows_for(incoming_df).select(KEY, "parts.*")
        partials_df = summaries.merge_partials(
            [incoming_df, existing_df], [KEY], aggregates
        )
    partials_df = partials_df.selectExpr(
        "*", f"struct({', '.join(agg.name for agg in aggregates)}) AS parts"
    )
    updates_df = summaries.finalize_partials(
        partials_df,
        [KEY, _LAST_LOAD_AGGREGATE.name, "parts"],
        summaries.SUMMARY_SPECS.values(),
    )
    return store.upsert(updates_df, batch_id)


def refresh_history_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all pending loads into the stored history aggregates, oldest first."""
    tables = read_history_tables(spark, data_dir)
    store = open_history_store(spark, resolve_output_dir(spark, output_dir))
    load_dates = collect_bounded(
        _union_history_keys(tables).select(LOAD_DATE).distinct(),
        MAX_LOADS,
        "the list of loads",
    )
    # If there is no history, apply an empty load so the table is still created.
    for (load_date,) in sorted(load_dates) or [(date.min,)]:
        apply_load(store, tables, load_date)
    return store.read().drop("parts")


def open_score_store(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Open the score table, which includes lineage columns for detecting stale scores.

    ``source`` is a hash of the model and the application. ``last_rows`` holds the latest load date at
    scoring time and the applicant's row count in that load. Batch IDs are prefixed with the load date.
    """
    return KeyedTable(spark, f"{base_dir}/portfolio_scores", [KEY])


def _scores(tables: Mapping[str, DataFrame], model: LinearModel) -> DataFrame:
    features_df = build_unpruned_features(tables)
    return features_df.select(KEY, model.score_rows(features_df))


def _filter_to_applicants(
    tables: Mapping[str, DataFrame], applicants_df: DataFrame
) -> dict[str, DataFrame]:
    keys_df = applicants_df.select(KEY)
    if fits_broadcast(keys_df):
        return {
            table: df.join(broadcast(keys_df), KEY, "left_semi")
            for table, df in tables.items()
        }
    # Shuffling raw history by key would skew one task on a hot key such as a pooled account. Unfiltered
    # history is aggregated map-side, and the join to the filtered applications drops the other keys.
    return {
        **tables,
        APPLICATIONS: tables[APPLICATIONS].join(keys_df, KEY, "left_semi"),
    }


def _compute_source_hashes(applications_df: DataFrame, model: LinearModel) -> DataFrame:
    model_digest = hashlib.sha256(repr(model).encode()).hexdigest()
    return applications_df.select(
        KEY, xxhash64(lit(model_digest), to_json(struct("*"))).alias("source")
    )


def rescore_after_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rescore only the applicants affected by the latest load and upsert their scores.

    If the store is at neither the latest nor the previous load, all applicants are first scored as of
    the previous load. Scores that are missing or stale (the model or application changed) are also
    recomputed, and scores with no matching application are deleted. Returns each affected applicant's
    score before and after the latest load, both computed with the current model and application.
    """
    model = read_linear_model(spark, model_dir or data_dir)
    tables = read_loan_tables(spark, data_dir)
    store = open_score_store(spark, resolve_output_dir(spark, output_dir))
    history_keys_df = _union_history_keys(tables)
    recent_loads = (
        history_keys_df.select(LOAD_DATE).distinct().orderBy(desc(LOAD_DATE)).take(2)
    )
    # With fewer than two loads, pad with date.min as a sentinel that precedes any real load.
    latest_load, previous_load, *_ = (
        day.isoformat()
        for day in (*(row[0] for row in recent_loads), date.min, date.min)
    )
    previous_tables = _filter_history_tables(tables, col(LOAD_DATE) < latest_load)

    new_row_counts_df = (
        history_keys_df.filter(col(LOAD_DATE) == latest_load)
        .groupBy(KEY)
        .agg(count("*").alias("new_rows"))
    )
    applicants_df = checkpoint(
        _compute_source_hashes(tables[APPLICATIONS], model)
        .join(new_row_counts_df, KEY, "left")
        .withColumn("last_rows", concat(lit(f"{latest_load}:"), "new_rows"))
    )
    affected_df = applicants_df.filter("new_rows > 0").select(KEY, "new_rows")

    def upsert_scores(
        scores_df: DataFrame, load_date: str, delete_unmatched: bool = False
    ) -> None:
        batch_id = f"{load_date}.{len(store.applied_batches())}"
        store.upsert(
            scores_df.select(KEY, PROBABILITY_COLUMN, "source", "last_rows"),
            batch_id,
            delete_unmatched,
        )

    last_applied_load = next(
        (batch_id.partition(".")[0] for batch_id in reversed(store.applied_batches())),
        None,
    )
    if last_applied_load in (previous_load, latest_load):
        old_scores_df = checkpoint(
            _scores(_filter_to_applicants(previous_tables, affected_df), model)
        )
        if not store.read().join(applicants_df, KEY, "left_anti").isEmpty():
            upsert_scores(
                store.read().join(applicants_df, KEY, "left_semi"),
                last_applied_load,
                delete_unmatched=True,
            )
    else:
        baseline_df = _scores(previous_tables, model).join(applicants_df, KEY)
        upsert_scores(
            baseline_df.withColumn("last_rows", lit(None).cast("string")),
            previous_load,
            delete_unmatched=True,
        )
        old_scores_df = store.read().select(KEY, PROBABILITY_COLUMN)

    stored_df = store.read().selectExpr(
        KEY, "source AS stored_source", "last_rows AS stored_rows"
    )
    is_current = (
        "source <=> stored_source AND (last_rows IS NULL OR last_rows <=> stored_rows)"
    )
    stale_df = checkpoint(
        applicants_df.join(stored_df, KEY, "left").filter(f"NOT ({is_current})")
    )
    if last_applied_load != latest_load or not stale_df.isEmpty():
        upsert_scores(
            _scores(_filter_to_applicants(tables, stale_df), model).join(stale_df, KEY),
            latest_load,
        )

    new_scores_df = store.rows_for(affected_df).select(
        KEY, col(PROBABILITY_COLUMN).alias("new_probability")
    )
    return affected_df.join(
        old_scores_df.withColumnRenamed(PROBABILITY_COLUMN, "old_probability"), KEY
    ).join(new_scores_df, KEY)
