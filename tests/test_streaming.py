"""Tests for streaming queries under late data, redelivery and failures, using synthetic requests."""

import math
from datetime import datetime, timedelta
from functools import partial

import pytest

from riskloom.models.linear import PROBABILITY_COLUMN
from riskloom.models.trees import Node, Tree
from riskloom.operators.frames import create_small_df
from riskloom.operators.serving import with_request_scores
from riskloom.operators.summaries import summarize_history
from riskloom.operators.validation import get_valid_requests
from riskloom.plans import streams
from riskloom.plans.refitting import refit_logistic_weights
from riskloom.schemas import APPLICATIONS, INSTALLMENTS, TABLE_SCHEMAS, REQUEST_SCHEMA
from riskloom.sources.artifacts import read_linear_model
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.requests import read_request_stream
from riskloom.sources.tables import file_stream_reader, read_table
from riskloom.streaming import monitoring, scoring
from riskloom.streaming.loading import start_csv_loading
from riskloom.streaming.running import replay, start_upserts
from tests.sample_requests import MODEL, body, make_empty_history, make_request_log
from tests.support import logistic, collect_sorted

# The session's time zone skips this hour when daylight saving starts.
BASE_TIME = datetime(2025, 3, 9, 2)
LATER_TIME = BASE_TIME + timedelta(days=20)
FIRST_BATCH = [
    (1, LATER_TIME, 7, body()),
    (2, LATER_TIME, 7, body(CNT_CHILDREN=3)),
    (3, LATER_TIME, 8, body()),
]
SECOND_BATCH = [
    FIRST_BATCH[0],
    (4, BASE_TIME + timedelta(minutes=30), 7, body()),
    (5, LATER_TIME, 8, None),
    (6, LATER_TIME, None, body()),
]
SCORE_SCHEMA = f"request_id long, {PROBABILITY_COLUMN} double"


def run_with_simulated_crash(
    spark,
    work_dir,
    start_query,
    first_batch=FIRST_BATCH,
    second_batch=SECOND_BATCH,
    schema=REQUEST_SCHEMA,
):
    """Run a stream over two batches, deleting the checkpoint commit log in between so the first is reprocessed."""

    def run_query():
        start_query(
            file_stream_reader(spark).schema(schema).parquet(f"{work_dir}/in")
        ).awaitTermination()

    create_small_df(spark, first_batch, schema).write.parquet(f"{work_dir}/in/first")
    run_query()
    for commit_file in (work_dir / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    create_small_df(spark, second_batch, schema).write.parquet(f"{work_dir}/in/second")
    run_query()


def test_reprocessed_batch_does_not_duplicate_scores(spark, tmp_path):
    run_with_simulated_crash(
        spark,
        tmp_path,
        partial(scoring.start_scoring, model=MODEL, output_dir=str(tmp_path)),
    )
    scores_df = scoring.read_scores(spark, str(tmp_path), SCORE_SCHEMA)
    assert [request_id for request_id, _ in collect_sorted(scores_df)] == [
        1,
        1,
        2,
        3,
        4,
        6,
    ]
    assert collect_sorted(
        spark.read.json(f"{tmp_path}/quarantine").select("request_id", "errors")
    ) == [(5, ["BODY"])]


def test_reprocessed_batch_does_not_duplicate_tree_scores(spark, tmp_path):
    stump = Tree(
        [
            Node(0, 1, 2, "CNT_CHILDREN", 3.0),
            Node(1, leaf_value=-1.0),
            Node(2, leaf_value=1.0),
        ]
    )
    start_query = partial(
        scoring.start_tree_scoring,
        history=make_empty_history(spark),
        ensemble=[stump],
        output_dir=str(tmp_path),
    )
    run_with_simulated_crash(spark, tmp_path, start_query)
    scores_df = scoring.read_scores(
        spark, str(tmp_path), "request_id long, margin double"
    )
    assert collect_sorted(scores_df) == [(1, -1), (2, 1), (3, -1), (4, -1), (6, -1)]


def test_reprocessed_batch_does_not_load_csv_files_twice(spark, tmp_path):
    first_batch = [(1, APPLICATIONS, "SK_ID_CURR\n7\n7\nbad")]
    second_batch = [(2, APPLICATIONS, "SK_ID_CURR\n8")]
    start_query = partial(
        start_csv_loading, table=APPLICATIONS, output_dir=str(tmp_path)
    )
    run_with_simulated_crash(
        spark,
        tmp_path,
        start_query,
        first_batch,
        second_batch,
        "file_id long, table_name string, content string",
    )
    loaded_df = read_table(spark, str(tmp_path), APPLICATIONS)
    assert collect_sorted(loaded_df.select("file_id", "sk_id_curr")) == [
        (1, 7),
        (1, 7),
        (2, 8),
    ]
    assert collect_sorted(
        read_table(spark, str(tmp_path), "quarantine").select("line")
    ) == [("bad",)]


def test_reprocessed_batch_does_not_double_count_payments(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/table", ["sk_id_curr"])

    def start_query(payments_df):
        return start_upserts(
            summarize_history(INSTALLMENTS, payments_df), table, str(tmp_path)
        )

    first_batch = [(7, 1, -9.0, -5.0, 10.0, 10.0, 1), (8, 2, -9.0, -9.0, 4.0, 4.0, 1)]
    second_batch = [(7, 1, -3.0, -1.0, 10.0, 5.0, 2)]
    schema = ", ".join(map(" ".join, TABLE_SCHEMAS[INSTALLMENTS].items()))
    run_with_simulated_crash(
        spark, tmp_path, start_query, first_batch, second_batch, schema
    )
    totals_df = table.read().select(
        "sk_id_curr", "instal_days_past_due_sum", "instal_amt_payment_sum"
    )
    assert collect_sorted(totals_df) == [(7, 6, 15), (8, 0, 4)]


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path):
    for i, row in enumerate(FIRST_BATCH):
        create_small_df(spark, [row], REQUEST_SCHEMA).coalesce(1).write.parquet(
            f"{tmp_path}/in/{i}"
        )
    backlog_df = read_request_stream(spark, f"{tmp_path}/in", batch_bytes=1)
    scoring.start_scoring(backlog_df, MODEL, str(tmp_path)).awaitTermination()
    expected_df = with_request_scores(
        create_small_df(spark, FIRST_BATCH, REQUEST_SCHEMA), MODEL
    ).select("request_id", PROBABILITY_COLUMN)
    assert collect_sorted(
        scoring.read_scores(spark, str(tmp_path), SCORE_SCHEMA)
    ) == collect_sorted(expected_df)
    assert len(list((tmp_path / "scores").iterdir())) == 3


def test_running_stream_picks_up_new_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    requests_df = read_request_stream(spark, f"{tmp_path}/in", "json-lines")
    query = scoring.start_scoring(
        requests_df, MODEL, str(tmp_path), interval="200 milliseconds"
    )
    try:
        for batch_id in range(2):
            (tmp_path / "next").write_text(body())
            (tmp_path / "next").rename(tmp_path / "in" / f"{batch_id}.jsonl")
            commit_file = tmp_path / "checkpoint" / "commits" / str(batch_id)
            assert any(
                not query.awaitTermination(1) and commit_file.exists()
                for _ in range(120)
            )
    finally:
        query.stop()
    assert scoring.read_scores(spark, str(tmp_path), SCORE_SCHEMA).count() == 2


def collect_materialized_view(spark, work_dir, build_view, key, **options):
    table = KeyedTable(spark, f"{work_dir}/table", [key], **options)
    run_with_simulated_crash(
        spark,
        work_dir,
        lambda df: start_upserts(build_view(df, MODEL), table, str(work_dir)),
    )
    return collect_sorted(table.read())


def test_late_invalid_and_duplicate_requests_do_not_overwrite_latest_score(
    spark, tmp_path
):
    assert collect_materialized_view(
        spark, tmp_path, monitoring.latest_scores, "sk_id_curr"
    ) == [
        (7, 2, LATER_TIME, pytest.approx(logistic(-0.45))),
        (8, 3, LATER_TIME, pytest.approx(logistic(-0.55))),
    ]


def test_hourly_traffic_counts_requests_once_by_event_time_even_if_late(
    spark, tmp_path
):
    base_score = logistic(-0.55)
    max_score = logistic(-0.45)
    assert collect_materialized_view(
        spark, tmp_path, monitoring.hourly_traffic, "hour_start", snapshot_every=1
    ) == [
        (BASE_TIME, 1, 0, pytest.approx(base_score), pytest.approx(base_score)),
        (
            LATER_TIME,
            5,
            1,
            pytest.approx((3 * base_score + max_score) / 4),
            pytest.approx(max_score),
        ),
    ]


def test_reprocessed_batch_does_not_change_daily_drift(spark, tmp_path):
    # Every score falls in the sixth band, which holds half of the baseline portfolio.
    drift_view = partial(monitoring.daily_drift, baseline=[0, 0, 0, 0, 0.5, 0.5, 0])
    expected_psi = pytest.approx(0.5 * math.log(2) + (0.0001 - 0.5) * math.log(0.0002))
    assert collect_materialized_view(spark, tmp_path, drift_view, "request_day") == [
        (BASE_TIME.date(), 1, expected_psi, True),
        (LATER_TIME.date(), 4, expected_psi, True),
    ]


@pytest.mark.parametrize("count", [0, 30])
def test_replay_is_idempotent(spark, tmp_path, count):
    start_query = partial(scoring.start_scoring, model=MODEL, output_dir=str(tmp_path))
    for _ in range(2):
        replay(make_request_log(spark, [body()] * count), str(tmp_path), start_query)
    assert scoring.read_scores(spark, str(tmp_path), SCORE_SCHEMA).count() == count
    assert len(list((tmp_path / "scores").iterdir())) == (3 if count else 1)


def test_stream_leaves_session_config_unchanged(spark, folder):
    original_conf = spark.conf.getAll
    replay(
        make_request_log(spark, [body()]),
        folder,
        partial(scoring.start_scoring, model=MODEL, output_dir=folder),
    )
    assert spark.conf.getAll == original_conf


def test_rollover_scores_with_model_version_active_at_request_time(
    spark, tiny_dir, tmp_path
):
    actual = collect_sorted(
        streams.stream_model_rollover(spark, tiny_dir, f"{tmp_path}/stream")
    )
    refit_logistic_weights(spark, tiny_dir, f"{tmp_path}/refitted")
    requests_df = read_table(spark, tiny_dir, "score_requests").distinct()
    cutover_time = max(row.requested_at for row in requests_df.collect()) - timedelta(
        days=7
    )
    expected = [
        (row.request_id, version, pytest.approx(row[PROBABILITY_COLUMN]))
        for version, model_dir in [(1, tiny_dir), (2, f"{tmp_path}/refitted")]
        for row in with_request_scores(
            requests_df, read_linear_model(spark, model_dir)
        ).collect()
        if not row.errors and (row.requested_at < cutover_time) == (version == 1)
    ]
    assert actual == sorted(expected, key=lambda row: row[0])


def test_rollover_keeps_first_model_version_without_refit(
    spark, tiny_dir, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr("riskloom.models.logistic.class_counts", lambda df: (0, 200))
    scores = streams.stream_model_rollover(spark, tiny_dir, str(tmp_path)).collect()
    valid_df = get_valid_requests(
        read_table(spark, tiny_dir, "score_requests").distinct()
    )
    assert [row.model_version for row in scores] == [1] * valid_df.count()
    assert (
        "version 1 stays live" in caplog.text
        and not (tmp_path / "models" / "version=2").exists()
    )
