"""Test scoring, explaining and refitting saved trees against row-by-row reference implementations."""

import math
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.models import trees
from riskloom.models.partial_dependence import partial_dependence
from riskloom.models.shapley import shapley_values
from riskloom.models.trees import Node, Tree
from riskloom.operators.frames import create_small_df
from riskloom.operators.serving import with_tree_scores
from riskloom.operators.validation import get_valid_requests
from riskloom.plans import evaluation, refitting
from riskloom.plans.features import build_portfolio_features
from riskloom.sources.artifacts import read_trees
from tests.sample_requests import body
from tests.support import (
    INF,
    NAN,
    logistic,
    pairwise_auc,
    get_decision_path,
    collect_sorted,
    goes_left,
    reference_margins,
)

LEAF_VALUES = {3: 1.0, 4: -2.0, 8: 4.0, 9: 8.0, 10: -0.5, 11: 3.0}

# The second tree splits on X twice along one path, and its node 5 is unreachable.
ENSEMBLE = [
    Tree([Node(0, leaf_value=0.25)]),
    Tree(
        [
            Node(0, 7, 2, "X", 1.0, missing_left=True),
            Node(7, 3, 4, "SHOP", left_levels=["a", ""]),
            Node(2, 5, 6, "X", 0.5),
            Node(5, 8, 9, "Y", 2.0),
            Node(6, 10, 11, "Y", 1.0, missing_left=True),
            *(
                Node(node_no, leaf_value=value)
                for node_no, value in LEAF_VALUES.items()
            ),
        ]
    ),
    Tree(
        [
            Node(0, 1, 2, "SHOP", left_levels=["b"], missing_left=True),
            Node(1, leaf_value=0.125),
            Node(2),
        ]
    ),
]


@pytest.fixture(scope="module")
def grid(spark):
    values = product(
        (None, NAN, -INF, 0.0, 1.0, INF), (None, 0, 1, 3), (None, "", "a", "A", "b")
    )
    rows = [(i, *row) for i, row in enumerate(values)]
    return create_small_df(spark, rows, "sk_id_curr long, x double, y int, shop string")


@pytest.fixture(scope="module")
def portfolio(spark, tiny_dir):
    return [
        row.asDict()
        for row in build_portfolio_features(spark, tiny_dir)
        .orderBy("sk_id_curr")
        .collect()
    ]


def test_batch_scoring_matches_row_by_row_reference(like_a_cluster, grid):
    scored_rows = with_tree_scores(grid, ENSEMBLE).collect()
    assert [row.margin for row in scored_rows] == reference_margins(
        ENSEMBLE, scored_rows
    ).tolist()
    assert collect_sorted(
        with_tree_scores(grid, ENSEMBLE[:1]).select("margin").distinct()
    ) == [(0.25,)]


def test_unknown_feature_fails_fast(grid):
    with pytest.raises(ValueError, match="unknown features: SHOP"):
        with_tree_scores(grid.drop("shop"), ENSEMBLE)


def test_partial_dependence_matches_brute_force_rescoring(like_a_cluster, grid):
    df = grid.filter("sk_id_curr % 7 > 1")
    rows = [row.asDict() for row in df.collect()]

    def build_expected_row(feature, case_no, label, value, predicate):
        margin = reference_margins(
            ENSEMBLE, [row | {feature.lower(): value} for row in rows]
        ).mean()
        observed_values = (row[feature.lower()] for row in rows)
        row_count = sum(
            case_no == 0 if x is None or x != x else predicate(x)
            for x in observed_values
        )
        threshold, level = (None, label) if feature == "SHOP" else (label, None)
        return feature, case_no, threshold, level, row_count, pytest.approx(margin)

    expected = [
        build_expected_row(feature, 0, None, None, lambda _: False)
        for feature in ("SHOP", "X", "Y")
    ]
    expected.append(
        build_expected_row("SHOP", 1, None, "other", lambda text: text == "A")
    )
    expected += [
        build_expected_row("SHOP", i, level, level, level.__eq__)
        for i, level in enumerate(["", "a", "b"], 2)
    ]
    for feature, (low, high) in {"X": (0.5, 1.0), "Y": (1.0, 2.0)}.items():
        expected.append(build_expected_row(feature, 1, None, -9.0, lambda x: x < low))
        expected.append(
            build_expected_row(feature, 2, low, low, lambda x: low <= x < high)
        )
        expected.append(build_expected_row(feature, 3, high, high, lambda x: x >= high))
    actual = sorted(map(tuple, partial_dependence(df, ENSEMBLE).collect()))
    assert actual == sorted(expected, key=lambda row: row[:2])
    assert {
        row[4:] for row in partial_dependence(grid.limit(0), ENSEMBLE).collect()
    } == {(0, None)}


@pytest.mark.parametrize("kept", ["true", "sk_id_curr IN (0, 62, 99)"])
def test_shapley_values_match_average_over_all_coalitions(grid, kept):
    rows = grid.filter(kept).collect()
    covers = [
        Counter(node.node_no for row in rows for node in get_decision_path(tree, row))
        for tree in ENSEMBLE
    ]

    def coalition_value(row, coalition):
        def subtree_value(nodes, cover, node_no):
            node = nodes[node_no]
            if node.left_no == -1:
                return node.leaf_value
            if node.feature in coalition:
                left_weight = goes_left(node, row)
            else:
                left_weight = (
                    cover[node.left_no] / cover[node_no] if cover[node_no] else 0.5
                )
            return left_weight * subtree_value(nodes, cover, node.left_no) + (
                1 - left_weight
            ) * subtree_value(nodes, cover, node.right_no)

        return sum(
            subtree_value({n.node_no: n for n in tree.nodes}, cover, 0)
            for tree, cover in zip(ENSEMBLE, covers)
        )

    features = trees.get_split_features(ENSEMBLE)
    expected = {
        (row.sk_id_curr, feature): sum(
            (coalition_value(row, {*subset, feature}) - coalition_value(row, subset))
            / (3 * math.comb(2, size))
            for size in range(3)
            for subset in combinations(set(features) - {feature}, size)
        )
        for row in rows
        for feature in features
    }
    actual = shapley_values(grid.filter(kept), ENSEMBLE).collect()
    expected_above_threshold = {
        key: value for key, value in expected.items() if abs(value) > 1e-6
    }
    assert {row[:2]: row.contribution for row in actual} == pytest.approx(
        expected_above_threshold
    )
    assert actual[0].base_margin == pytest.approx(coalition_value(rows[0], ()))


def test_contributions_sum_to_saved_model_margin(spark, tiny_dir, portfolio):
    shapley_df = evaluation.tree_shapley_values(spark, tiny_dir)
    totals_df = shapley_df.groupBy("sk_id_curr").agg(
        F.sum("contribution") + F.max("base_margin")
    )
    expected = reference_margins(read_trees(spark, tiny_dir), portfolio)
    assert [total for _, total in collect_sorted(totals_df)] == pytest.approx(
        expected, abs=1e-5
    )


def test_permutation_importance_matches_manual_permutation(spark, tiny_dir, portfolio):
    ensemble = read_trees(spark, tiny_dir)
    labels = [row["target"] for row in portfolio]
    actual = {
        row.feature: row
        for row in evaluation.permutation_importance(spark, tiny_dir).collect()
    }
    assert sorted(actual) == trees.get_split_features(ensemble)
    half = len(portfolio) // 2
    baseline_auc = pairwise_auc(labels, reference_margins(ensemble, portfolio))
    for column in ("ext_source_2", "organization_type", "amt_credit", "cc_sk_dpd_max"):
        permuted_rows = [
            row | {column: other[column]}
            for row, other in zip(portfolio, portfolio[half:] + portfolio[:half])
        ]
        permuted_auc = pairwise_auc(labels, reference_margins(ensemble, permuted_rows))
        assert actual[column.upper()][1:] == pytest.approx((baseline_auc, permuted_auc))


def test_refreshed_leaves_match_sequential_refit(spark, tiny_dir, portfolio, folder):
    saved_trees = read_trees(spark, tiny_dir)
    target = np.array([row["target"] for row in portfolio])
    weight = np.where(target == 1, (1 - target).sum() / target.sum(), 1)
    margin, expected = np.zeros(len(target)), []
    for tree_no, tree in enumerate(saved_trees):
        leaves = np.array(
            [get_decision_path(tree, row)[-1].node_no for row in portfolio]
        )
        p = logistic(margin)
        for node_no in (node.node_no for node in tree.nodes if node.left_no == -1):
            leaf_mask = leaves == node_no
            value = (
                0.03
                * (weight * (target - p))[leaf_mask].sum()
                / ((weight * p * (1 - p))[leaf_mask].sum() + 1)
            )
            expected.append(
                (tree_no, node_no, leaf_mask.sum(), pytest.approx(value, abs=1e-12))
            )
            margin[leaf_mask] += value

    assert (
        collect_sorted(refitting.refresh_tree_leaves(spark, tiny_dir, folder))
        == expected
    )
    refreshed_trees = read_trees(spark, folder)
    assert [tree.splits for tree in refreshed_trees] == [
        tree.splits for tree in saved_trees
    ]
    assert reference_margins(refreshed_trees, portfolio) == pytest.approx(margin)
