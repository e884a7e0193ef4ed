"""Exact partial dependence of a tree ensemble on each of its features, in one pass over the data.

With one feature fixed to a value, a row reaches a leaf if that value satisfies the path's splits on the
feature and the row satisfies all the other splits. Each leaf therefore needs only one count per feature on
its path, which avoids rescoring the rows for every value.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.models.trees import LEAF, Ensemble, InputBatch, Tree, build_input_struct
from riskloom.operators.frames import create_small_df, get_string_columns
from riskloom.session import ship_package

_SUMS_SCHEMA = "feature string, case_no int, applicants long, rows long, margins double"


class FeatureBins(NamedTuple):
    """The bins of a feature, as defined by the ensemble's splits.

    Bin 0 holds missing values, and bin 1 holds numbers below all thresholds or unlisted categories. Bins from 2
    onwards correspond to ``listed``: either category levels, or thresholds whose bins extend to the next threshold.
    """

    feature: str
    is_text: bool
    listed: Sequence

    def examples(self) -> InputBatch:
        """Return one representative row per bin."""
        size = len(self.listed) + 2
        if self.is_text:
            return InputBatch(
                size,
                {},
                {
                    self.feature: (
                        np.arange(size) - 1,
                        pa.array([None, *self.listed], pa.string()),
                    )
                },
            )
        return InputBatch(
            size, {self.feature: np.array([np.nan, -np.inf, *self.listed])}, {}
        )

    def of(self, inputs: InputBatch) -> np.ndarray:
        if self.is_text:
            codes, levels = inputs.texts[self.feature]
            level_indices = (
                pc.index_in(levels, pa.array(self.listed, levels.type))
                .fill_null(-1)
                .to_numpy()
            )
            return np.append(level_indices + 2, 0)[codes]
        values = inputs.numbers[self.feature]
        return np.where(
            np.isnan(values), 0, np.searchsorted(self.listed, values, "right") + 1
        )


def partial_dependence(features_df: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Return one row per split feature and bin.

    ``applicants`` counts the rows in the bin. ``mean_margin`` averages all rows with the feature fixed to that bin.
    """
    spark = features_df.sparkSession
    ship_package(spark)
    inputs_df = features_df.select(
        build_input_struct(features_df, ensemble).alias("inputs")
    )
    feature_bins = _build_feature_bins(
        ensemble, {column.upper() for column in get_string_columns(features_df)}
    )
    bin_labels = [
        (feature, bin_no, *((None, value) if is_text else (value, None)))
        for feature, is_text, split_values in feature_bins
        for bin_no, value in enumerate([None, None, *split_values])
    ]
    sums_df = inputs_df.mapInArrow(
        partial(_sum_margins, ensemble, feature_bins), _SUMS_SCHEMA
    )
    return (
        create_small_df(
            spark,
            bin_labels,
            "feature string, case_no int, threshold double, level_value string",
        )
        .unionByName(sums_df, allowMissingColumns=True)
        .groupBy("feature", "case_no")
        .agg(
            expr("max(threshold) AS threshold"),
            expr("max(level_value) AS level_value"),
            expr("zeroifnull(sum(applicants)) AS applicants"),
            expr("try_divide(sum(margins), sum(rows)) AS mean_margin"),
        )
    )


def _build_feature_bins(
    ensemble: Ensemble, string_columns: set[str]
) -> list[FeatureBins]:
    by_feature: dict[str, set] = {}
    for split in (split for tree in ensemble for split in tree.splits):
        split_values = (
            split.left_levels if split.feature in string_columns else [split.threshold]
        )
        by_feature.setdefault(split.feature, set()).update(split_values)
    return [
        FeatureBins(feature, feature in string_columns, sorted(values))
        for feature, values in by_feature.items()
    ]


def _iter_leaf_masks(
    tree: Tree, rows_by_feature: Mapping[str, InputBatch]
) -> Iterator[tuple[float, dict[str, np.ndarray]]]:
    """Yield each leaf's value and, per path feature, a mask of the rows that satisfy all splits on that feature."""

    def traverse(node_idx: int, masks: dict[str, np.ndarray]) -> Iterator:
        node, (left, right) = tree.nodes[node_idx], tree.children[node_idx]
        if left == LEAF:
            yield node.leaf_value, masks
            return
        goes_left = rows_by_feature[node.feature].goes_left(node)
        for child, branch_mask in ((left, goes_left), (right, ~goes_left)):
            yield from traverse(
                child,
                masks | {node.feature: branch_mask & masks.get(node.feature, True)},
            )

    return traverse(0, {})


def _sum_margins(
    ensemble: Ensemble, cases: Sequence[FeatureBins], batches: Iterator[pa.RecordBatch]
) -> Iterator:
    examples = {bins.feature: bins.examples() for bins in cases}
    for batch in batches:
        inputs = InputBatch.from_arrow(batch["inputs"])
        all_rows = np.ones(inputs.size, bool)
        margin_sum = 0.0
        deltas = {
            feature: np.zeros(example.size) for feature, example in examples.items()
        }
        for tree in ensemble:
            by_row = _iter_leaf_masks(tree, dict.fromkeys(examples, inputs))
            by_bin = _iter_leaf_masks(tree, examples)
            for (leaf_value, row_masks), (_, bin_masks) in zip(by_row, by_bin):
                leaf_count = np.count_nonzero(
                    reduce(np.logical_and, row_masks.values(), all_rows)
                )
                margin_sum += leaf_value * leaf_count
                for feature, bin_mask in bin_masks.items():
                    other_masks = (
                        mask for name, mask in row_masks.items() if name != feature
                    )
                    eligible_count = np.count_nonzero(
                        reduce(np.logical_and, other_masks, all_rows)
                    )
                    deltas[feature] += leaf_value * (
                        eligible_count * bin_mask - leaf_count
                    )
        for bins in cases:
            num_bins = examples[bins.feature].size
            yield pa.record_batch(
                {
                    "feature": pa.repeat(bins.feature, num_bins),
                    "case_no": np.arange(num_bins, dtype=np.int32),
                    "applicants": np.bincount(bins.of(inputs), minlength=num_bins),
                    "rows": np.full(num_bins, inputs.size),
                    "margins": margin_sum + deltas[bins.feature],
                }
            )
