"""Logistic regression scoring as column expressions: standardisation, weighted sum and sigmoid.

Model parameters are literals in the query plan, so scoring needs no join, shuffle or Python UDF.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    concat,
    expr,
    get,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    transform,
)

from riskloom.functions import sql_text
from riskloom.functions.constants import constant
from riskloom.functions.numeric import sigmoid, to_float32
from riskloom.operators.alignment import (
    align_fields,
    build_indicator_inputs,
    build_numeric_inputs,
    to_dense,
)

MAX_FEATURES = 200_000
PROBABILITY_COLUMN = "default_probability"

_FLOAT32_MAX = float(np.finfo(np.float32).max)


def _get_slot_value(values: Sequence[float], slot: Column) -> Column:
    return get(constant(list(values), "array<double>"), slot)


@dataclass(frozen=True)
class Scaler:
    """The centre and scale of each manifest feature, in manifest order."""

    features: tuple[str, ...]
    centers: tuple[float, ...]
    scales: tuple[float, ...]

    def scale(self, slot: Column, x: Column) -> Column:
        """Standardise one feature value in double precision, then cast it to float32."""
        return to_float32(
            (x - _get_slot_value(self.centers, slot))
            / _get_slot_value(self.scales, slot)
        )

    def scale_all(self, inputs: Column) -> Column:
        """Return the dense standardised vector. Missing features are 0 before scaling, not after."""
        return transform(
            to_dense(inputs, len(self.features)), lambda x, slot: self.scale(slot, x)
        )


@dataclass(frozen=True)
class LinearModel:
    """Logistic regression model with a scaler, one weight per feature and an intercept."""

    scaler: Scaler
    weights: tuple[float, ...]
    intercept: float

    @property
    def features(self) -> tuple[str, ...]:
        return self.scaler.features

    def contribution(self, slot: Column, x: Column) -> Column:
        """Return one feature's contribution to the margin.

        The scaled input is clipped to the finite float32 range, because two infinite contributions
        of opposite sign would make the score NaN.
        """
        z = self.scaler.scale(slot, x)
        z = greatest(least(z, lit(_FLOAT32_MAX)), lit(-_FLOAT32_MAX))
        return _get_slot_value(self.weights, slot) * z

    def contributions_at_zero(self) -> list[float]:
        """Return each feature's contribution to the margin when its value is 0."""
        z = np.clip(
            -np.divide(self.scaler.centers, self.scaler.scales),
            -_FLOAT32_MAX,
            _FLOAT32_MAX,
        )
        return np.multiply(self.weights, z.astype(np.float32)).tolist()

    def margin(self, inputs: Column) -> Column:
        """Return the log-odds of default: the baseline margin of an all-zero row plus each input's delta."""
        baselines = self.contributions_at_zero()

        def add_delta(acc: Column, entry: Column) -> Column:
            slot = entry["slot"]
            return acc + (
                self.contribution(slot, entry["x"]) - _get_slot_value(baselines, slot)
            )

        return aggregate(
            inputs, lit(math.fsum([self.intercept, *baselines])), add_delta
        )

    def score_rows(self, features_df: DataFrame) -> Column:
        """Return the default probability for each row of a feature table.

        Numeric columns are known from the schema, so their contributions are expanded into plain
        arithmetic that supports Spark codegen. The lambdas in ``margin`` are interpreted instead.
        """
        baselines = self.contributions_at_zero()
        scaler = self.scaler
        delta_exprs = []
        for slot, x in build_numeric_inputs(features_df, self.features).items():
            z = f"float(({x} - {scaler.centers[slot]}D) / {scaler.scales[slot]}D)"
            z = f"greatest(least({z}, {_FLOAT32_MAX}D), {-_FLOAT32_MAX}D)"
            delta_exprs.append(f"({self.weights[slot]}D * {z} - {baselines[slot]}D)")
        margin = self.margin(build_indicator_inputs(features_df, self.features)) + expr(
            sql_text.total(delta_exprs)
        )
        return sigmoid(margin).alias(PROBABILITY_COLUMN)

    def score_request(
        self, numbers_col: str = "numbers", texts_col: str = "texts"
    ) -> Column:
        """Return the default probability for validated requests."""
        return sigmoid(
            self.margin(align_fields(self.features, numbers_col, texts_col))
        ).alias(PROBABILITY_COLUMN)

    def top_reasons(self, inputs: Column, top_n: int) -> Column:
        """Return the ``top_n`` largest positive contributions as (feature, x, contribution), largest first."""

        def build_sort_key(slot: Column, x: Column) -> Column:
            return struct(
                (-self.contribution(slot, x)).alias("relief"),
                slot.alias("slot"),
                x.alias("x"),
            )

        # Missing features have constant contributions, so only the largest ``top_n`` are candidates.
        ranked_slots = np.argsort(
            np.negative(self.contributions_at_zero()), kind="stable"
        ).tolist()
        missing_slots = F.slice(
            array_except(constant(ranked_slots, "array<int>"), inputs["slot"]), 1, top_n
        )
        candidates = concat(
            transform(inputs, lambda entry: build_sort_key(entry["slot"], entry["x"])),
            transform(missing_slots, lambda slot: build_sort_key(slot, lit(0.0))),
        )
        positive_candidates = F.filter(candidates, lambda entry: entry["relief"] < 0)
        feature_names = constant(self.features, "array<string>")
        return transform(
            F.slice(sort_array(positive_candidates), 1, top_n),
            lambda entry: struct(
                get(feature_names, entry["slot"]).alias("feature"),
                entry["x"].alias("x"),
                (-entry["relief"]).alias("contribution"),
            ),
        )
