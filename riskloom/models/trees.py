"""Gradient-boosted tree ensembles and inference on tables and requests.

A trained ensemble can have two hundred thousand nodes, far more than a SQL expression can hold,
so the trees are evaluated on Arrow batches. Spark selects and casts the inputs; there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, lit, struct, when

from riskloom.functions import lending, sql_text
from riskloom.models.levels import Levels
from riskloom.operators.frames import get_string_columns
from riskloom.session import ship_package

MAX_NODES = 2_000_000
LEAF = -1

_NUMBER, _TEXT = "number:", "text:"


class Node(NamedTuple):
    """A split or leaf node. Numeric values go left if below ``threshold``, categorical ones if in ``left_levels``."""

    node_no: int
    left_no: int = LEAF
    right_no: int = LEAF
    feature: str = ""
    threshold: float = 0.0
    left_levels: Sequence[str] = ()
    missing_left: bool = False
    leaf_value: float = 0.0


class Tree:
    """A decision tree. Nodes are addressed by their index in ``nodes``, with the root at index 0."""

    def __init__(self, nodes: Sequence[Node]) -> None:
        self.nodes = sorted(nodes, key=lambda node: (node.node_no != 0, node.node_no))
        node_indices = {
            node.node_no: index for index, node in enumerate(self.nodes)
        } | {LEAF: LEAF}
        self.children = [
            (node_indices[node.left_no], node_indices[node.right_no])
            for node in self.nodes
        ]
        self.values = np.array([node.leaf_value for node in self.nodes])

    @property
    def splits(self) -> list[Node]:
        return [node for node in self.nodes if node.left_no != LEAF]

    def leaves(self, rows: InputBatch) -> np.ndarray:
        return route_to_leaves(
            self.children, lambda index: rows.goes_left(self.nodes[index]), rows.size
        )

    def predict(self, rows: InputBatch) -> np.ndarray:
        return self.values[self.leaves(rows)]


Ensemble = Sequence[Tree]


@dataclass(frozen=True)
class TreeModel:
    """A trained ensemble with the metadata needed to reproduce its preprocessing at scoring time."""

    ensemble: Ensemble
    features: Sequence[str]
    levels: Levels
    settings: Mapping[str, Any]


def get_split_features(ensemble: Ensemble) -> list[str]:
    return sorted({node.feature for tree in ensemble for node in tree.splits})


def route_to_leaves(
    children: Sequence[tuple[int, int]],
    goes_left: Callable[[int], np.ndarray],
    num_rows: int,
) -> np.ndarray:
    """Return the leaf index for each of ``num_rows`` rows.

    Every split is evaluated on all rows and the results are combined with branchless arithmetic.
    For shallow trees that is several times faster than traversing the tree row by row.
    """
    index_type = np.min_scalar_type(-len(children)).type
    return np.broadcast_to(_descend(children, goes_left, index_type, 0), num_rows)


def _descend(
    children: Sequence[tuple[int, int]],
    goes_left: Callable[[int], np.ndarray],
    index_type: type,
    index: int,
):
    """Return each row's leaf index in the subtree rooted at ``index``.

    A recursive closure would form a reference cycle and keep the rows in memory until a full garbage collection.
    """
    left, right = children[index]
    if left == LEAF:
        return index_type(index)
    right_leaves = _descend(children, goes_left, index_type, right)
    return right_leaves + goes_left(index).view(np.int8) * (
        _descend(children, goes_left, index_type, left) - right_leaves
    )


@dataclass(frozen=True)
class InputBatch:
    """One Arrow batch of model inputs: numeric values (NaN if missing) and dictionary-encoded strings."""

    size: int
    numbers: Mapping[str, np.ndarray]
    texts: Mapping[str, tuple[np.ndarray, pa.Array]]

    @classmethod
    def from_arrow(cls, inputs: pa.StructArray) -> InputBatch:
        numbers, texts = {}, {}
        for field, values in zip(inputs.type, inputs.flatten()):
            if field.name.startswith(_NUMBER):
                numbers[field.name.removeprefix(_NUMBER)] = values.to_numpy(
                    zero_copy_only=False
                )
            elif field.name.startswith(_TEXT):
                encoded = values.dictionary_encode()
                codes = encoded.indices.fill_null(-1).to_numpy()
                texts[field.name.removeprefix(_TEXT)] = codes, encoded.dictionary
        return cls(len(inputs), numbers, texts)

    def goes_left(self, split: Node) -> np.ndarray:
        feature = split.feature
        if feature in self.texts and (split.left_levels or feature not in self.numbers):
            codes, levels = self.texts[feature]
            is_left = pc.is_in(levels, pa.array(split.left_levels, levels.type))
            return np.append(
                is_left.to_numpy(zero_copy_only=False), split.missing_left
            )[codes]
        values = self.numbers[feature]
        return (
            ~(values >= split.threshold)
            if split.missing_left
            else values < split.threshold
        )

    def borrowing(self, feature: str, other: InputBatch) -> InputBatch:
        """Return a copy of this batch with the values of ``feature`` replaced by those in ``other``."""
        if feature in self.texts:
            return InputBatch(
                self.size, self.numbers, {**self.texts, feature: other.texts[feature]}
            )
        return InputBatch(
            self.size, {**self.numbers, feature: other.numbers[feature]}, self.texts
        )


def build_input_struct(features_df: DataFrame, ensemble: Ensemble) -> Column:
    """Build a struct of the feature table columns that the ensemble splits on."""
    columns = {column.upper(): column for column in features_df.columns}
    split_features = get_split_features(ensemble)
    unknown = [feature for feature in split_features if feature not in columns]
    if unknown:
        raise ValueError(f"the trees split on unknown features: {', '.join(unknown)}")
    string_columns = set(get_string_columns(features_df))

    def build_field(feature: str) -> Column:
        column = sql_text.name(columns[feature])
        if columns[feature] in string_columns:
            return expr(f"{column} AS {sql_text.name(_TEXT + feature)}")
        return expr(f"double({column}) AS {sql_text.name(_NUMBER + feature)}")

    return _as_struct([build_field(feature) for feature in split_features])


def request_inputs(ensemble: Ensemble) -> Column:
    """Build the input struct for enriched requests, using the training rules and no zero imputation.

    A field is null if it is absent, has the wrong type for the split, or holds the ``DAYS_EMPLOYED`` sentinel.
    """

    def build_field(feature: str, is_categorical: bool) -> Column:
        source = "enriched_texts" if is_categorical else "enriched_numbers"
        value = expr(f"try_element_at({source}, {sql_text.string(feature)})")
        if not is_categorical and feature == "DAYS_EMPLOYED":
            value = lending.sentinel_to_null(value)
        return value.alias((_TEXT if is_categorical else _NUMBER) + feature)

    field_specs = {
        (node.feature, bool(node.left_levels))
        for tree in ensemble
        for node in tree.splits
    }
    return _as_struct([build_field(*spec) for spec in sorted(field_specs)])


def nullify_unseen_levels(rows: DataFrame, levels: Levels, row_id: str) -> DataFrame:
    """Replace categorical values not seen in training with null in the ``inputs`` struct column."""
    inputs = col("inputs")
    names = rows.schema["inputs"].dataType.names
    categoricals = {
        name.removeprefix(_TEXT): inputs[name]
        for name in names
        if name.startswith(_TEXT)
    }
    encoded_df, codes = levels.coded(rows, categoricals, row_id)
    seen = {
        _TEXT + feature: when(code.isNotNull(), categoricals[feature])
        for feature, code in codes.items()
    }
    cleaned = struct(*(seen.get(name, inputs[name]).alias(name) for name in names))
    return encoded_df.withColumn("inputs", cleaned).select(*rows.columns)


def _as_struct(fields: list[Column]) -> Column:
    return struct(*(fields or [lit(0).alias("unused")]))


def margin(spark: SparkSession, ensemble: Ensemble, inputs: Column) -> Column:
    """Predict the log-odds of default as the sum of one leaf value per tree."""
    return _make_arrow_udf(spark, partial(_margin, ensemble), "double")(inputs).alias(
        "margin"
    )


def predict_selected_margin(
    spark: SparkSession,
    ensembles: Sequence[Ensemble],
    inputs: Column,
    ensemble_index: Column,
) -> Column:
    """Predict each row's margin with the ensemble selected by its ``ensemble_index``."""
    ship_package(spark)

    def apply_trees(batch: pa.Array, ensemble_indices: pa.Array) -> pa.Array:
        margins = np.zeros(len(batch))
        for index, ensemble in enumerate(ensembles):
            mask = ensemble_indices.to_numpy() == index
            margins[mask] = _margin(ensemble, InputBatch.from_arrow(batch.filter(mask)))
        return pa.array(margins)

    return arrow_udf(apply_trees, "double")(inputs, ensemble_index)


def predict_staged_margins(
    spark: SparkSession, ensemble: Ensemble, inputs: Column, base_margin: Column
) -> Column:
    """Return an array of the cumulative margin after each tree, starting from ``base_margin``."""
    base_struct = struct(base_margin.alias(_NUMBER + "margin"))
    return _make_arrow_udf(
        spark, partial(_compute_staged_margins, ensemble), "array<double>"
    )(inputs, base_struct)


def predict_swapped_margins(
    spark: SparkSession, ensemble: Ensemble, own: Column, other: Column
) -> Column:
    """Return an array of margins: the baseline, then one per split feature with its value taken from ``other``."""
    return _make_arrow_udf(
        spark, partial(_compute_swapped_margins, ensemble), "array<double>"
    )(own, other)


def _make_arrow_udf(
    spark: SparkSession, predict_fn: Callable[..., np.ndarray], return_type: str
):
    """Wrap ``predict_fn`` in an Arrow UDF over input structs. A 2-D result must have one column per input row."""
    ship_package(spark)

    def apply_trees(*inputs: pa.Array) -> pa.Array:
        result = predict_fn(*map(InputBatch.from_arrow, inputs))
        if result.ndim == 1:
            return pa.array(result)
        offsets = np.arange(0, result.size + 1, len(result), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, result.T.ravel())

    return arrow_udf(apply_trees, return_type)


def _margin(ensemble: Ensemble, rows: InputBatch) -> np.ndarray:
    return sum((tree.predict(rows) for tree in ensemble), np.zeros(rows.size))


def _compute_staged_margins(
    ensemble: Ensemble, rows: InputBatch, before: InputBatch
) -> np.ndarray:
    return np.cumsum(
        [before.numbers["margin"], *(tree.predict(rows) for tree in ensemble)], axis=0
    )[1:]


def _compute_swapped_margins(
    ensemble: Ensemble, own: InputBatch, other: InputBatch
) -> np.ndarray:
    """Compute the baseline and swapped margins, re-evaluating only the trees that split on each feature."""
    variants = {
        feature: (index, own.borrowing(feature, other))
        for index, feature in enumerate(get_split_features(ensemble), start=1)
    }
    margins = np.zeros((len(variants) + 1, own.size))
    leaf_values = np.empty_like(margins)
    for tree in ensemble:
        leaf_values[:] = tree.predict(own)
        for feature in get_split_features([tree]):
            index, swapped_batch = variants[feature]
            leaf_values[index] = tree.predict(swapped_batch)
        margins += leaf_values
    return margins
