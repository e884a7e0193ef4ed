"""Check distributed ranking and metrics against single-node reference implementations."""

import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, expr, lit

from riskloom.operators import metrics, ordering
from riskloom.operators.bootstrap import bootstrap_auc
from riskloom.operators.correlation import pairwise_correlations
from riskloom.operators.frames import create_small_df
from riskloom.plans import evaluation, evaluation_sql, scoring_sql
from riskloom.plans.monitoring import approx_score_percentiles
from riskloom.plans.profiling import approx_column_cardinality
from riskloom.schemas import TABLE_SCHEMAS
from tests.support import INF, pairwise_auc, get_physical_plan, collect_sorted


@pytest.fixture(scope="module")
def scores():
    """Return scores correlated with the label, about a third of them tied at one value."""
    rng = np.random.default_rng(3)
    target = (rng.random(3000) < 0.2).astype("int32")
    score = np.where(
        rng.random(3000) < 1 / 3, 0.25, (rng.normal(size=3000) + target).round(2)
    )
    return pd.DataFrame({"sk_id_curr": range(3000), "target": target, "score": score})


def test_auc_counts_ties_as_half_and_is_null_for_single_class(spark):
    rows = [(None, 0.1, 0), (None, 0.4, 0), (None, 0.4, 1), (None, 0.8, 1)]
    rows += [("b", 0.3, 1), ("c", 0.0, 1), ("c", -0.0, 0)]
    result = metrics.roc_auc(
        create_small_df(spark, rows, "segment string, score double, target int"),
        "score",
        ["segment"],
    )
    assert collect_sorted(result.drop("mean_score")) == [
        (None, 2, 2, 0.875),
        ("b", 1, 0, None),
        ("c", 1, 1, 0.5),
    ]
    assert "SinglePartition" not in get_physical_plan(result)


def test_auc_plan_shuffles_counts_twice_then_only_partial_aggregates(spark, scores):
    df = spark.createDataFrame(scores).withColumn("half", expr("sk_id_curr % 2"))
    plan_nodes = re.findall(
        r"(?<=Exchange )\w+|MapInArrow",
        get_physical_plan(metrics.roc_auc(df, "score", ["half"])),
    )
    assert plan_nodes[::-1] == [
        "hashpartitioning",
        "rangepartitioning",
        "MapInArrow",
        "hashpartitioning",
    ]


def test_auc_and_ks_are_exact_across_range_partitions(spark, like_a_cluster, scores):
    df = spark.createDataFrame(scores).withColumn("model", lit("m"))
    expected = pairwise_auc(scores.target, scores.score)
    assert metrics.roc_auc(df, "score").first().auc == pytest.approx(
        expected, abs=1e-12
    )
    cdfs = pd.crosstab(scores.score, scores.target, normalize="columns").cumsum()
    model_metrics = metrics.compute_model_metrics(df, "score", ["model"]).first()
    assert (model_metrics.auc, model_metrics.ks) == pytest.approx(
        (expected, (cdfs[0] - cdfs[1]).abs().max())
    )


def test_row_index_and_quantiles_are_exact_across_range_partitions(
    spark, like_a_cluster, scores
):
    df = spark.createDataFrame(scores)
    indexed_df, total = ordering.with_row_index(
        df, [desc("score"), "sk_id_curr"], "place"
    )
    sorted_ids = scores.sort_values(
        ["score", "sk_id_curr"], ascending=[False, True]
    ).sk_id_curr
    assert total == len(scores) and collect_sorted(
        indexed_df.select("place", "sk_id_curr")
    ) == list(enumerate(sorted_ids))

    quantiles_df = ordering.exact_quantiles(
        df.withColumnRenamed("score", "value"), ["target"], 10
    )
    expected = {
        (target, sorted(values)[math.ceil(k * len(values) / 10) - 1])
        for target, values in scores.groupby("target").score
        for k in range(1, 10)
    }
    assert collect_sorted(quantiles_df.select("target", "value")) == sorted(expected)


def test_running_totals_reset_per_group_without_reshuffling(spark, like_a_cluster):
    counts_df = spark.range(3000).selectExpr(
        "id % 7 AS part", "id AS value", "id % 5 AS rows"
    )
    result = ordering.with_running_totals(counts_df, ["part"], "value", ["rows"])
    assert not re.search(
        r"Exchange \w+partitioning", get_physical_plan(result), re.IGNORECASE
    )
    grouped_counts = counts_df.toPandas().groupby("part").rows
    expected = list(
        zip(range(3000), grouped_counts.cumsum(), grouped_counts.transform("sum"))
    )
    assert (
        collect_sorted(result.select("value", "running_rows", "total_rows")) == expected
    )
    assert ordering.with_running_totals(
        counts_df.limit(0), ["part"], "value", ["rows"]
    ).isEmpty()


def test_running_count_numbers_rows_per_group_across_range_partitions(
    spark, like_a_cluster
):
    result = ordering.with_running_count(
        spark.range(3000).selectExpr("id", "id % 3 AS part"), ["part"], "id", "rows"
    )
    assert collect_sorted(result.select("id", "running_rows", "total_rows")) == [
        (n, n // 3 + 1, 1000) for n in range(3000)
    ]


def test_deciles_handle_small_and_empty_inputs(spark):
    assert collect_sorted(ordering.with_deciles(spark.range(3), ["id"], "decile")) == [
        (0, 1),
        (1, 4),
        (2, 7),
    ]
    assert ordering.with_deciles(spark.range(0), ["id"], "decile").isEmpty()


@pytest.mark.parametrize("spacing", [1e-2, 1e-13, 0.0])
def test_auc_bounds_are_tight_for_clustered_or_tied_scores(spark, spacing):
    score_expr = (
        f"0.5 + if(id % 3 = 0, 0, {spacing}D * (xxhash64(id) / 1e19 + id % 2 * 0.3))"
    )
    df = spark.range(0, 40_000, 1, 8).selectExpr(
        "int(id % 2) AS target", f"{score_expr} AS score"
    )
    bounds = metrics.approx_auc_with_bounds(df, "score").first()
    exact = metrics.roc_auc(df, "score").first()
    assert (bounds.positives, bounds.negatives) == (20_000, 20_000)
    assert (
        bounds.auc_low
        <= min(exact.auc, bounds.auc)
        <= max(exact.auc, bounds.auc)
        <= bounds.auc_high
    )
    assert bounds.auc_high - bounds.auc_low < 0.002


def test_auc_bounds_are_null_for_single_class(spark):
    df = spark.range(5).selectExpr("0 AS target", "id / 10 AS score")
    assert collect_sorted(metrics.approx_auc_with_bounds(df, "score")) == [
        (0, 5, None, None, None)
    ]


def test_bootstrap_auc_matches_delong_regardless_of_partitioning(
    spark, like_a_cluster, scores
):
    df = spark.createDataFrame(scores).selectExpr(
        "*", "explode(array('a', 'b')) AS model_name"
    )
    first, second = sorted(bootstrap_auc(df, "score").collect())
    assert first[1:] == pytest.approx(second[1:], abs=1e-12)

    positives, negatives = (
        scores.score[scores.target == label].to_numpy() for label in (1, 0)
    )
    concordance = (positives[:, None] > negatives) + (
        positives[:, None] == negatives
    ) / 2
    delong_se = math.sqrt(
        concordance.mean(1).var(ddof=1) / len(positives)
        + concordance.mean(0).var(ddof=1) / len(negatives)
    )
    assert first.auc == pytest.approx(concordance.mean(), abs=1e-12)
    assert first.std_error == pytest.approx(delong_se, rel=0.25)
    assert (first.auc_low, first.auc_high) == pytest.approx(
        first.auc + 1.96 * delong_se * np.array([-1, 1]), abs=delong_se
    )
    assert collect_sorted(bootstrap_auc(df.where("target = 0"), "score"))[0] == (
        "a",
        None,
        None,
        None,
        None,
    )


@pytest.mark.parametrize(
    "curve, expected",
    [
        ([0.60, 0.70, 0.70, 0.69, 0.80], (1, 3, 0.70)),
        ([0.60, 0.59, 0.61, 0.60], (2, 3, 0.61)),
        ([None, None, None, None], (0, 2, None)),
    ],
)
def test_early_stopping(curve, expected):
    assert metrics.evaluate_early_stopping(curve, patience=2) == expected


def test_correlations_use_pairwise_complete_rows(spark, like_a_cluster):
    rng = np.random.default_rng(5)
    base = rng.normal(size=400)
    is_complete = np.arange(400) < 150
    pdf = pd.DataFrame(
        {
            "a": np.where(np.arange(400) == 399, 1e13, 1e9 + base),
            "b": np.where(is_complete, rng.normal(size=400) - 3 * base, INF),
            "c": np.where(is_complete, 0.1, base),
            "d": np.where(is_complete, 0.7, np.nan),
        }
    )
    assert collect_sorted(
        pairwise_correlations(spark.createDataFrame(pdf), list("dcba"))
    ) == [
        (
            "A",
            "B",
            150,
            pytest.approx(np.corrcoef(base[is_complete], pdf.b[is_complete])[0, 1]),
        ),
        ("A", "C", 400, pytest.approx(np.corrcoef(pdf.a, pdf.c)[0, 1])),
    ]


def test_auc_intervals_contain_exact_auc(spark, data_dir, database):
    exact = dict(
        database.sql(
            f"SELECT model_name, auc FROM ({evaluation_sql.MODEL_COMPARISON})"
        ).fetchall()
    )
    bounds = evaluation.approx_model_auc(spark, data_dir).first()
    assert (
        bounds.auc_low <= exact["linear"] <= bounds.auc_high <= bounds.auc_low + 0.005
    )
    intervals = evaluation.auc_bootstrap_interval(spark, data_dir).collect()
    assert {row.model_name: row.auc for row in intervals} == pytest.approx(exact)
    assert all(row.auc_low < row.auc < row.auc_high for row in intervals)


def test_weekly_percentiles_are_within_rank_error_tolerance(spark, data_dir, database):
    weekly_scores = database.sql(
        f"WITH {scoring_sql.REQUEST_CTES} SELECT date_trunc('week', requested_at)::DATE,"
        " list(default_probability) FROM request_scores JOIN requests USING (request_id) GROUP BY 1"
    ).fetchall()
    actual = approx_score_percentiles(spark, data_dir).collect()
    assert len(actual) == 7 * len(weekly_scores)
    for week, percentile, score_count, probability in actual:
        values = np.array(dict(weekly_scores)[week])
        assert score_count == len(values)
        assert (
            sum(values < probability - 1e-12)
            <= (percentile / 100 + 0.002) * score_count + 1
        )
        assert (
            sum(values <= probability + 1e-12)
            >= (percentile / 100 - 0.002) * score_count - 1
        )


def test_cardinality_estimates_are_within_tolerance(spark, data_dir, database):
    actual = approx_column_cardinality(spark, data_dir).collect()
    assert len(actual) == sum(map(len, TABLE_SCHEMAS.values())) + 5
    for table, column, non_null_count, estimate in actual:
        predicate = (
            f"NOT isnan({column})"
            if TABLE_SCHEMAS[table].get(column.lower()) == "double"
            else "true"
        )
        query = f"SELECT count({column}), count(DISTINCT {column}) FROM {table} WHERE {predicate}"
        ((expected_count, distinct_count),) = database.sql(query).fetchall()
        assert estimate <= non_null_count == expected_count
        assert estimate == pytest.approx(distinct_count, rel=0.03)
