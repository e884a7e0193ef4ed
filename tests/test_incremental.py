"""Tests for incremental table updates and recovery from interrupted runs."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import expr

from riskloom import storage
from riskloom.operators import joins
from riskloom.operators.frames import create_small_df
from riskloom.plans import incremental, incremental_sql, scoring_sql
from riskloom.schemas import APPLICATIONS
from riskloom.sources.artifacts import read_linear_model, write_linear_model
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.tables import read_history_tables, read_loan_tables, write_table
from tests.support import assert_same_table, open_database, collect_sorted


def query_expected(data_dir, sql):
    with open_database(data_dir) as database:
        return database.sql(sql).to_arrow_table()


def test_upserts_are_idempotent_and_ordered_across_snapshots(spark, folder):
    table = KeyedTable(spark, folder, ["key"], snapshot_every=3)
    expected = {}
    assert table.read() is None
    for batch in range(5):
        updates = {batch: batch, batch + 1: batch, 0: None if batch == 2 else batch}
        assert table.upsert(
            create_small_df(spark, updates.items(), "key int, value int"),
            f"load_{batch}",
        )
        expected |= updates
        assert collect_sorted(table.read()) == sorted(expected.items())
    assert not table.upsert(
        create_small_df(spark, [(0, -1)], "key int, value int"), "load_1"
    )
    assert collect_sorted(table.read()) == sorted(expected.items())
    assert collect_sorted(
        table.rows_for(create_small_df(spark, [(0,), (1,), (9,)], "key int"))
    ) == [(0, 4), (1, 1)]
    assert collect_sorted(table.read(as_of="load_1")) == [(0, 1), (1, 1), (2, 1)]


def test_refresh_resumes_after_interrupted_load(spark, tiny_dir, folder, monkeypatch):
    original_write_bytes = storage.write_bytes

    def fail_on_third_commit_marker(session, path, content):
        if "/applied/0000000002_" in path:
            raise InterruptedError
        original_write_bytes(session, path, content)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "write_bytes", fail_on_third_commit_marker)
        incremental.refresh_history_features(spark, tiny_dir, folder)
    store = incremental.open_history_store(spark, folder)
    first_batch, _ = store.applied_batches()

    assert not incremental.apply_load(
        store, read_history_tables(spark, tiny_dir), date.fromisoformat(first_batch)
    )
    for _ in range(2):
        stored_df = incremental.refresh_history_features(spark, tiny_dir, folder)
        assert_same_table(
            stored_df.toArrow(),
            query_expected(tiny_dir, incremental_sql.STORED_HISTORY),
        )
    assert store.written_by(store.applied_batches()[-1]).count() < stored_df.count()


def assert_matches_full_recompute(spark, tiny_dir, folder):
    rescored = incremental.rescore_after_load(spark, tiny_dir, folder).toArrow()
    assert_same_table(
        rescored, query_expected(tiny_dir, incremental_sql.RESCORED_APPLICANTS)
    )
    stored_df = (
        incremental.open_score_store(spark, folder)
        .read()
        .select("sk_id_curr", "default_probability")
    )
    assert_same_table(
        stored_df.toArrow(), query_expected(tiny_dir, scoring_sql.PORTFOLIO_SCORES)
    )
    return rescored


@pytest.mark.parametrize("change", ["applications", "model"])
def test_rescoring_updates_stale_scores_when_applications_or_model_change(
    spark, tiny_dir, folder, change
):
    latest_load_date = query_expected(
        tiny_dir, "SELECT max(loaded_on) FROM installments_payments"
    )[0][0].as_py()
    tables = read_loan_tables(spark, tiny_dir)
    model = read_linear_model(spark, tiny_dir)
    applications_df = tables.pop(APPLICATIONS)
    if change == "model":
        model = replace(model, intercept=model.intercept + 1)
    else:
        # Since last week, a third of the applicants were deleted, as many were inserted, and another third updated.
        previous_exprs = {
            "sk_id_curr": "if(sk_id_curr % 3 = 0, -sk_id_curr, sk_id_curr)"
        }
        previous_exprs["ext_source_2"] = "if(sk_id_curr % 3 = 1, 0.123, ext_source_2)"
        applications_df = applications_df.withColumns(
            {column: expr(sql) for column, sql in previous_exprs.items()}
        )
    last_week_dir = f"{folder}/last_week"
    write_linear_model(spark, model, last_week_dir)
    write_table(applications_df, last_week_dir, APPLICATIONS)
    for table, df in tables.items():
        write_table(
            df.filter(f"loaded_on < '{latest_load_date}'"), last_week_dir, table
        )
    incremental.rescore_after_load(spark, last_week_dir, folder)
    assert_matches_full_recompute(spark, tiny_dir, folder)


def test_empty_history_tables_return_empty_results(spark, tiny_dir, folder):
    for table, df in read_loan_tables(spark, tiny_dir).items():
        write_table(df if table == APPLICATIONS else df.limit(0), folder, table)
    assert incremental.refresh_history_features(spark, folder).isEmpty()
    assert incremental.rescore_after_load(spark, folder, model_dir=tiny_dir).isEmpty()


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_incremental_rescoring_matches_full_recompute(
    spark, tiny_dir, folder, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    store = incremental.open_score_store(spark, folder)
    for _ in range(2):
        rescored = assert_matches_full_recompute(spark, tiny_dir, folder)
    _, latest_batch = store.applied_batches()
    assert store.written_by(latest_batch).count() == len(rescored)
