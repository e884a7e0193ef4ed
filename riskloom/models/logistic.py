"""Fit the feature manifest, scaler and weights of the logistic regression model."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, var_pop

from riskloom.models.blocks import Blocks, expit
from riskloom.models.lbfgs import minimise
from riskloom.models.linear import MAX_FEATURES, LinearModel, Scaler
from riskloom.operators.alignment import align_columns
from riskloom.operators.encoding import count_levels
from riskloom.operators.features import get_numeric_features
from riskloom.operators.frames import collect_bounded, get_string_columns
from riskloom.operators.sampling import class_counts
from riskloom.schemas import KEY, LABEL
from riskloom.storage import checkpoint

# The objective is the mean logistic loss plus L2_PENALTY times the sum of squared weights.
L2_PENALTY = 0.005

_BYTES_PER_INPUT = 16


class InputStatistics(NamedTuple):
    """Summary statistics for one feature over all rows, including zeros."""

    mean: float
    deviation: float
    zero_share: float


class FitResult(NamedTuple):
    """Fitted logistic coefficients, the number of passes over the data, and convergence status."""

    weights: list[float]
    intercept: float
    iterations: int
    converged: bool


def fit_manifest(features_df: DataFrame) -> list[str]:
    """Return the numeric feature names, followed by a ``COLUMN_value`` indicator for each observed category."""
    string_columns = get_string_columns(features_df)
    column_order = {
        column.upper(): index for index, column in enumerate(string_columns)
    }
    levels = collect_bounded(
        count_levels(features_df, string_columns),
        MAX_FEATURES,
        "the list of text levels",
    )
    levels.sort(key=lambda level: (column_order[level.feature], level.value))
    numeric_names = [column.upper() for column in get_numeric_features(features_df)]
    return list(
        dict.fromkeys(
            numeric_names + [f"{level.feature}_{level.value}" for level in levels]
        )
    )


def compute_input_statistics(
    inputs_df: DataFrame, num_features: int
) -> list[InputStatistics] | None:
    """Compute per-slot statistics of the sparse ``inputs`` column in one pass; return None if there are no rows."""
    # Append sentinel slot -1 to every row to get the row count from the same aggregation.
    entries_df = inputs_df.selectExpr(
        "inline(array_append(inputs, struct(-1 AS slot, 1D AS x)))"
    ).filter("x != 0")
    stats_df = entries_df.groupBy("slot").agg(
        F.count("x"), avg("x"), var_pop("x"), F.min("x"), F.max("x")
    )
    by_slot = {slot: stats for slot, *stats in stats_df.collect()}
    if not by_slot:
        return None
    num_rows = by_slot[-1][0]

    def include_zeros(
        count: int, mean: float, variance: float, min_value: float, max_value: float
    ):
        if count == num_rows and min_value == max_value:
            return InputStatistics(min_value, 0.0, 0.0)
        density = count / num_rows
        zero_share = (num_rows - count) / num_rows
        stddev = math.sqrt(density * (variance + zero_share * mean * mean))
        return InputStatistics(density * mean, stddev, zero_share)

    all_zero = InputStatistics(0.0, 0.0, 1.0)
    return [
        include_zeros(*by_slot[slot]) if slot in by_slot else all_zero
        for slot in range(num_features)
    ]


def fit_scaler(inputs_df: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit a scaler from each input's mean and population standard deviation. Constant inputs get a scale of 1."""
    return _build_scaler(features, compute_input_statistics(inputs_df, len(features)))


def _build_scaler(
    features: Sequence[str], statistics: Sequence[InputStatistics] | None
) -> Scaler:
    if statistics is None:
        raise ValueError("a scaler cannot be fitted without rows")
    centers = tuple(stats.mean for stats in statistics)
    return Scaler(
        tuple(features), centers, tuple(stats.deviation or 1.0 for stats in statistics)
    )


def build_labelled_inputs(table: DataFrame, features: Sequence[str]) -> DataFrame:
    """Build and checkpoint the key, label and sparse ``inputs`` columns of a feature table."""
    return checkpoint(
        table.select(KEY, LABEL, align_columns(table, features).alias("inputs"))
    )


def fit_linear_model(
    inputs_df: DataFrame, features: Sequence[str], penalty: float = L2_PENALTY
) -> tuple[LinearModel, FitResult] | None:
    """Fit the scaler and weights on the output of ``build_labelled_inputs``; return None if a class is missing.

    Each L-BFGS pass aggregates one gradient over the cached rows. Time and memory scale with the number
    of non-zero inputs, so the same solver handles both small manifests and those with many indicators.
    """
    positives, negatives = class_counts(inputs_df)
    if not (positives and negatives):
        return None
    statistics = compute_input_statistics(inputs_df, len(features))
    scaler = _build_scaler(features, statistics)
    density = np.array([1 - stats.zero_share for stats in statistics])
    standardiser = _Standardiser(
        np.array(scaler.centers), np.array(scaler.scales), is_common=density > 0.5
    )
    ridge = np.array([2 * penalty] * len(features) + [0.0])

    with Blocks(
        inputs_df, standardiser.encode, row_bytes=_BYTES_PER_INPUT * (1 + density.sum())
    ) as blocks:

        def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
            count, loss, gradient = standardiser.loss_terms(coefficients, blocks)
            return (
                loss / count + ridge @ coefficients**2 / 2,
                gradient / count + ridge * coefficients,
            )

        start = np.append(np.zeros(len(features)), math.log(positives / negatives))
        solution, num_passes, converged = minimise(objective, start)
    *weights, intercept = solution.tolist()
    return LinearModel(scaler, tuple(weights), intercept), FitResult(
        weights, intercept, num_passes, converged
    )


class _InputBlock(NamedTuple):
    """A block of rows, with common inputs as a dense matrix and the rest in sparse COO (row, slot, value) format."""

    common: np.ndarray
    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray
    label: np.ndarray


class _Standardiser(NamedTuple):
    """Standardises inputs while preserving sparsity.

    Common inputs (non-zero in most rows) are centred in the block, so a large mean does not cost precision.
    Centring sparse inputs would densify them, so the aggregated sums are corrected for their means instead.
    """

    centers: np.ndarray
    scales: np.ndarray
    is_common: np.ndarray

    def encode(self, table: pa.Table) -> _InputBlock:
        inputs = table["inputs"].combine_chunks()
        slots, values = (field.to_numpy() for field in inputs.flatten().flatten())
        rows = pc.list_parent_indices(inputs).to_numpy().astype(np.int32)
        is_sparse = ~self.is_common[slots]
        dense = np.zeros((len(table), self.is_common.sum()))
        dense[rows[~is_sparse], self.is_common.cumsum()[slots[~is_sparse]] - 1] = (
            values[~is_sparse]
        )
        dense -= self.centers[self.is_common]
        dense /= self.scales[self.is_common]
        sparse_values = values[is_sparse] / self.scales[slots[is_sparse]]
        return _InputBlock(
            dense,
            rows[is_sparse],
            slots[is_sparse],
            sparse_values,
            table[LABEL].to_numpy(),
        )

    def loss_terms(
        self, coefficients: np.ndarray, blocks: Blocks[_InputBlock]
    ) -> tuple[int, float, np.ndarray]:
        """Return the row count, total loss, and gradient with respect to the weights followed by the intercept."""
        weights = coefficients[:-1]
        shifts = np.where(self.is_common, 0, self.centers / self.scales)
        compute_terms = partial(
            _compute_loss_gradient_terms,
            weights,
            weights[self.is_common],
            coefficients[-1] - shifts @ weights,
        )
        count, loss, residual, dense_gradient, sparse_gradient = blocks.total(
            compute_terms
        )
        gradient = sparse_gradient - shifts * residual
        gradient[self.is_common] = dense_gradient
        return count, loss, np.append(gradient, residual)


def _compute_loss_gradient_terms(
    weights: np.ndarray,
    common_weights: np.ndarray,
    offset: float,
    block: _InputBlock,
    _state: None,
) -> list:
    """Return a block's row count, loss, residual sum, and gradient terms for the dense and sparse inputs."""
    count = len(block.label)
    margin = block.common @ common_weights + offset
    margin += np.bincount(block.rows, block.values * weights[block.slots], count)
    residual = expit(margin) - block.label
    loss = np.sum(np.logaddexp(0, margin) - block.label * margin)
    sparse_gradient = np.bincount(
        block.slots, block.values * residual[block.rows], len(weights)
    )
    return [count, loss, residual.sum(), residual @ block.common, sparse_gradient]
