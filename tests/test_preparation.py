"""Tests for holdout splits, folds, class weights, categorical encoding and salted joins."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from riskloom.operators import encoding, joins, sampling
from riskloom.operators.frames import create_small_df
from riskloom.plans.features_sql import FEATURE_CTES
from riskloom.plans.preparation import quantile_bin_edges, train_test_split
from riskloom.schemas import KEY
from tests.support import get_physical_plan, collect_sorted


def applicants(spark, count, num_partitions=4):
    return spark.range(0, count, 1, num_partitions).toDF(KEY)


@pytest.mark.parametrize("count", [0, 1, 5, 11, 15, 60_001])
def test_holdout_has_exact_size(spark, count):
    split_df, test_count = sampling.with_holdout(applicants(spark, count))
    assert split_df.where("is_test").count() == test_count == -(-count // 5)
    assert split_df.where("NOT is_test").count() == count - test_count


def test_holdout_depends_only_on_ids_and_seed(spark, monkeypatch):
    def collect_holdout_ids(df, **options):
        return collect_sorted(
            sampling.with_holdout(df, **options)[0].where("is_test").select(KEY)
        )

    expected = collect_holdout_ids(applicants(spark, 20_000))
    assert collect_holdout_ids(applicants(spark, 20_000), seed=1) != expected
    monkeypatch.setattr(sampling, "_BITS_PER_PASS", 3)
    assert (
        collect_holdout_ids(applicants(spark, 20_000, 7).orderBy(desc(KEY))) == expected
    )


def test_holdout_is_independent_of_id_order_and_avoids_shuffle(spark, data_dir):
    split_df = train_test_split(spark, data_dir)
    split_pdf = split_df.toPandas().sort_values(KEY)
    assert (
        set(split_pdf.test_rows)
        == {split_pdf.is_test.sum()}
        == {math.ceil(len(split_pdf) / 5)}
    )
    assert all(
        0.15 < half.mean() < 0.25
        for half in np.array_split(split_pdf.is_test.to_numpy(), 2)
    )
    assert "Exchange" not in get_physical_plan(split_df)


@pytest.mark.parametrize("count", [3, 12, 30_004])
def test_fold_sizes_differ_by_at_most_one(spark, count):
    sizes = dict(
        sampling.with_folds(applicants(spark, count)).groupBy("fold").count().collect()
    )
    sizes = [sizes.get(fold, 0) for fold in range(5)]
    assert sum(sizes) == count and max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize(
    "positives, expected",
    [(2, [(0, 1.0), (1, 4.0)]), (0, [(0, None)]), (10, [(1, None)])],
)
def test_class_weights(spark, positives, expected):
    labels_df = spark.range(10).selectExpr(f"int(id < {positives}) AS target")
    assert collect_sorted(sampling.with_class_weights(labels_df).distinct()) == expected


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_levels_are_indexed_in_code_point_order(
    spark, like_a_cluster, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    levels = ["", "B", "a", "a ", "e\u0301", "\u00e9", "\uff5e", "\U0001f3e0"]
    rows = [(i, level, "x") for i, level in enumerate(levels)] + [(8, None, None)]
    df = create_small_df(spark, rows[::-1], "sk_id_curr long, z string, a string")

    codes_df = encoding.apply_category_codes(
        df, ["z"], encoding.fit_category_codes(df, ["z"])
    )
    assert collect_sorted(codes_df) == [
        (i, "Z", i if i < 8 else -1, 8) for i in range(9)
    ]
    one_hot_df = encoding.apply_indicators(
        df, ["z", "a"], encoding.fit_indicators(df, ["z", "a"])
    )
    expected = [(i, [i, 8], [f"Z_{level}", "A_x"], 9) for i, level in enumerate(levels)]
    assert collect_sorted(one_hot_df) == [*expected, (8, [], [], 9)]


def test_one_hot_encoding_preserves_rows_without_string_columns(spark):
    df = applicants(spark, 2)
    one_hot_df = encoding.apply_indicators(df, [], encoding.fit_indicators(df, []))
    assert collect_sorted(one_hot_df) == [(0, [], [], 0), (1, [], [], 0)]


def test_salted_join_balances_hot_and_null_keys_across_partitions(
    spark, like_a_cluster
):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS found")
    joined_df = joins.salted_lookup_join(skewed_df, lookup_df, ["key"], "id")
    assert collect_sorted(joined_df) == collect_sorted(
        skewed_df.join(lookup_df, "key", "left")
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.25 * min(
        partition_sizes
    )


def test_bin_edges_are_observed_values_within_rank_tolerance(spark, data_dir, database):
    feature_values = database.sql(
        f"WITH {FEATURE_CTES} SELECT feature, list(number ORDER BY number) FROM cells"
        " JOIN completeness USING (feature) WHERE kept AND isfinite(number) GROUP BY feature"
    ).fetchall()
    edges_by_feature = (
        quantile_bin_edges(spark, data_dir)
        .toPandas()
        .sort_values("edge_no")
        .groupby("feature")
    )
    assert edges_by_feature.ngroups == len(feature_values)
    for feature, sorted_values in feature_values:
        edges = edges_by_feature.get_group(feature)
        count = len(sorted_values)
        assert list(edges.edge_no) == list(range(1, 256)) and set(edges.filled) == {
            count
        }
        assert edges.edge.is_monotonic_increasing
        tolerance = 1e-9 * edges.edge.abs()
        lower_rank = np.searchsorted(sorted_values, edges.edge - tolerance, "left")
        upper_rank = np.searchsorted(sorted_values, edges.edge + tolerance, "right")
        assert all(lower_rank < upper_rank)
        assert all(lower_rank <= (edges.edge_no / 256 + 0.001) * count + 1)
        assert all(upper_rank >= (edges.edge_no / 256 - 0.001) * count - 1)
