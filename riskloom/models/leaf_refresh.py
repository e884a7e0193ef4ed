"""Refit a saved ensemble's leaf values on new data without changing its splits."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.models.blocks import Blocks, expit
from riskloom.models.boosting import TreeSettings
from riskloom.models.trees import Ensemble, InputBatch, Tree, build_input_struct
from riskloom.operators.sampling import class_counts
from riskloom.schemas import KEY, LABEL
from riskloom.storage import checkpoint

_TREES_PER_UPDATE = 32


class _RoutedBlock(NamedTuple):
    """Per-tree leaf indices and labels for a block of rows."""

    leaves: np.ndarray
    label: np.ndarray


def refresh_leaves(
    features_df: DataFrame, ensemble: Ensemble, settings: TreeSettings = TreeSettings()
) -> tuple[Ensemble, list[np.ndarray]]:
    """Return the ensemble with refitted leaves and, for each tree, the number of rows ending at each node.

    Rows are routed to leaves once. Each tree's leaf values depend on all earlier trees, so trees
    are refitted sequentially, with one small aggregation each over the cached leaf indices.
    """
    inputs_df = checkpoint(
        features_df.select(
            KEY, LABEL, build_input_struct(features_df, ensemble).alias("inputs")
        )
    )
    positives, negatives = class_counts(inputs_df)
    if not positives + negatives:
        raise ValueError("leaves cannot be refitted without rows")
    positive_weight = negatives / max(positives, 1)

    refreshed_trees, counts = [], []
    unapplied: dict[int, np.ndarray] = {}
    with Blocks(
        inputs_df, partial(_route_to_leaves, ensemble), row_bytes=len(ensemble) + 1
    ) as blocks:
        for tree_no, tree in enumerate(ensemble):
            if len(unapplied) == _TREES_PER_UPDATE:
                blocks.update(partial(_update_margins, unapplied))
                unapplied = {}
            sum_gradients = partial(
                _sum_gradients_by_leaf,
                unapplied,
                tree_no,
                len(tree.nodes),
                positive_weight,
            )
            count, gradient, hessian = blocks.total(sum_gradients)
            values = settings.learning_rate * gradient / (hessian + settings.l2)
            nodes = [
                node._replace(leaf_value=value)
                for node, value in zip(tree.nodes, values.tolist())
            ]
            unapplied[tree_no] = values
            refreshed_trees.append(Tree(nodes))
            counts.append(count)
    return refreshed_trees, counts


def _route_to_leaves(ensemble: Ensemble, table: pa.Table) -> _RoutedBlock:
    inputs = InputBatch.from_arrow(table["inputs"].combine_chunks())
    leaves = np.array([tree.leaves(inputs) for tree in ensemble])
    return _RoutedBlock(leaves, table[LABEL].to_numpy() == 1)


def _update_margins(
    values: Mapping[int, np.ndarray], block: _RoutedBlock, margin: np.ndarray | None
) -> np.ndarray:
    tree_outputs = (
        leaf_values[block.leaves[tree_no]] for tree_no, leaf_values in values.items()
    )
    return sum(tree_outputs, np.zeros(len(block.label)) if margin is None else margin)


def _sum_gradients_by_leaf(
    unapplied: Mapping[int, np.ndarray],
    tree_no: int,
    nodes: int,
    positive_weight: float,
    block: _RoutedBlock,
    margin: np.ndarray | None,
) -> list[np.ndarray]:
    p = expit(_update_margins(unapplied, block, margin))
    weight = np.where(block.label, positive_weight, 1.0)
    terms = (None, weight * (block.label - p), weight * p * (1 - p))
    return [np.bincount(block.leaves[tree_no], term, nodes) for term in terms]
