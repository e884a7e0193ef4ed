"""Exact Shapley values of tree margins, with unknown features marginalised by node cover.

Uses the path-dependent TreeSHAP value function (Lundberg, Erion and Lee, 2018), which is a sum over
leaves. For one leaf, let z be the fraction of cover that a feature's splits send towards the leaf,
and let o be 1 if the row satisfies those splits and 0 otherwise. The feature's contribution is

    leaf value * (o - z) * integral over t in [0, 1] of the product of (z + t * (o - z))

where the product runs over the other features on the leaf's path. The integrand is a
polynomial, so Gauss-Legendre quadrature with a few points gives the integral exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import get, lit

from riskloom.functions.constants import constant
from riskloom.models.trees import (
    LEAF,
    Ensemble,
    InputBatch,
    Tree,
    get_split_features,
    build_input_struct,
)
from riskloom.schemas import KEY
from riskloom.session import ship_package
from riskloom.storage import checkpoint

MIN_CONTRIBUTION = 0.000001


class _LeafPath(NamedTuple):
    """A root-to-leaf path, with each feature's (node index, goes left) decisions and cover fraction."""

    value: float
    turns: dict[str, list[tuple[int, bool]]]
    shares: dict[str, float]


def shapley_values(
    features_df: DataFrame,
    ensemble: Ensemble,
    min_contribution: float = MIN_CONTRIBUTION,
) -> DataFrame:
    """Return the Shapley ``contribution`` and ``base_margin`` for each applicant and feature.

    Only contributions whose magnitude exceeds ``min_contribution`` are kept. The first pass counts
    the rows per leaf; the second computes contributions within each partition, without a shuffle.
    """
    ship_package(features_df.sparkSession)
    inputs_df = checkpoint(
        features_df.select(
            KEY, build_input_struct(features_df, ensemble).alias("inputs")
        )
    )
    counts_df = inputs_df.mapInArrow(
        partial(_count_rows_per_leaf, ensemble), "tree_no long, at long, rows long"
    )
    covers = [np.zeros(len(tree.nodes)) for tree in ensemble]
    for tree_no, node_idx, cover in (
        counts_df.groupBy("tree_no", "at").sum("rows").collect()
    ):
        covers[tree_no][node_idx] = cover

    paths = [_build_leaf_paths(tree, cover) for tree, cover in zip(ensemble, covers)]
    base_margin = sum(
        path.value * np.prod(list(path.shares.values()))
        for tree_paths in paths
        for path in tree_paths
    )
    explain = partial(_explain_batches, ensemble, paths, min_contribution)
    return inputs_df.mapInArrow(
        explain, f"{KEY} long, feature_no int, contribution double"
    ).select(
        KEY,
        get(
            constant(get_split_features(ensemble), "array<string>"), "feature_no"
        ).alias("feature"),
        "contribution",
        lit(float(base_margin)).alias("base_margin"),
    )


def _count_rows_per_leaf(
    ensemble: Ensemble, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(
        (len(ensemble), max(len(tree.nodes) for tree in ensemble)), np.int64
    )
    for batch in batches:
        inputs = InputBatch.from_arrow(batch["inputs"])
        counts += [
            np.bincount(tree.leaves(inputs), minlength=counts.shape[1])
            for tree in ensemble
        ]
    nonzero_indices = np.nonzero(counts)
    yield pa.record_batch(
        [*nonzero_indices, counts[nonzero_indices]], ["tree_no", "at", "rows"]
    )


def _build_leaf_paths(tree: Tree, leaf_covers: np.ndarray) -> list[_LeafPath]:
    @cache
    def get_cover(node_idx: int) -> float:
        left, right = tree.children[node_idx]
        return (
            leaf_covers[node_idx]
            if left == LEAF
            else get_cover(left) + get_cover(right)
        )

    def traverse(
        node_idx: int, decisions: dict, cover_fractions: dict
    ) -> Iterator[_LeafPath]:
        if tree.children[node_idx][0] == LEAF:
            yield _LeafPath(tree.values[node_idx], decisions, cover_fractions)
            return
        feature = tree.nodes[node_idx].feature
        for child, is_left in zip(tree.children[node_idx], (True, False)):
            fraction = (
                get_cover(child) / get_cover(node_idx) if get_cover(node_idx) else 0.5
            )
            yield from traverse(
                child,
                decisions
                | {feature: [*decisions.get(feature, ()), (node_idx, is_left)]},
                cover_fractions
                | {feature: cover_fractions.get(feature, 1.0) * fraction},
            )

    return list(traverse(0, {}, {}))


def _explain_batches(
    ensemble: Ensemble,
    paths: list[list[_LeafPath]],
    floor: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    feature_to_index = {
        feature: index for index, feature in enumerate(get_split_features(ensemble))
    }
    for batch in batches:
        inputs = InputBatch.from_arrow(batch["inputs"])
        contributions = np.zeros((len(feature_to_index), inputs.size))
        for tree, tree_paths in zip(ensemble, paths):
            split_indices = [
                node_idx
                for node_idx, node in enumerate(tree.nodes)
                if node.left_no != LEAF
            ]
            left_masks = {
                node_idx: inputs.goes_left(tree.nodes[node_idx])
                for node_idx in split_indices
            }
            for path in tree_paths if split_indices else ():
                for feature, values in zip(
                    path.turns, _leaf_contributions(path, left_masks)
                ):
                    contributions[feature_to_index[feature]] += values
        row_nos, feature_nos = np.nonzero(np.abs(contributions.T) > floor)
        columns = [
            batch[KEY].take(row_nos),
            feature_nos.astype(np.int32),
            contributions[feature_nos, row_nos],
        ]
        yield pa.record_batch(columns, [KEY, "feature_no", "contribution"])


def _leaf_contributions(
    path: _LeafPath, left_masks: dict[int, np.ndarray]
) -> np.ndarray:
    """Return one leaf's contributions as an array of shape (path features, rows)."""
    feature_masks = np.array(
        [
            np.logical_and.reduce(
                [left_masks[node_idx] == is_left for node_idx, is_left in decisions]
            )
            for decisions in path.turns.values()
        ]
    )
    depth, num_rows = feature_masks.shape
    if 2**depth >= num_rows:
        return _integrate_path(path, feature_masks)
    # Rows with the same mask pattern get the same contributions, so compute each pattern only once.
    patterns = np.arange(2**depth, dtype=np.min_scalar_type(2**depth - 1))
    bits = patterns[2 ** np.arange(depth)][:, None]
    by_pattern = _integrate_path(path, (patterns & bits) > 0)
    return by_pattern.take(np.bitwise_or.reduce(feature_masks * bits, axis=0), axis=1)


def _integrate_path(path: _LeafPath, feature_masks: np.ndarray) -> np.ndarray:
    cover_fractions = np.array(list(path.shares.values()))[:, None]
    slopes = feature_masks - cover_fractions
    integral = np.zeros(feature_masks.shape)
    for point, weight in zip(*_quadrature(len(cover_fractions))):
        factors = cover_fractions + point * slopes
        # A factor is 0 only where its slope is also 0, so the fallback divisor does not affect the result.
        integral += weight * factors.prod(axis=0) / np.where(factors > 0, factors, 1)
    return path.value * slopes * integral


@cache
def _quadrature(depth: int) -> tuple[np.ndarray, np.ndarray]:
    points, weights = np.polynomial.legendre.leggauss((depth + 1) // 2)
    return (points + 1) / 2, weights / 2
