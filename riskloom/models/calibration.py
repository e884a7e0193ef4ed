"""Calibrate tree margins into probabilities that match the observed default rates."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get

from riskloom.functions.constants import constant
from riskloom.models.logistic import FitResult, fit_linear_model
from riskloom.operators.frames import collect_bounded
from riskloom.operators.metrics import count_classes
from riskloom.operators.score_runs import (
    IsotonicBlock,
    pool_range,
    pool_adjacent_violators,
)
from riskloom.schemas import KEY, LABEL
from riskloom.session import ship_package

MAX_STEPS = 1_000_000


def fit_sigmoid(margins: DataFrame) -> FitResult | None:
    """Fit the maximum-likelihood slope and intercept for Platt scaling (Platt, 1999).

    Return None if there is no finite solution: a class is missing, or the classes are separable.
    """
    class_ranges = (
        margins.groupBy(LABEL).agg(F.min("margin"), F.max("margin")).collect()
    )
    if len(class_ranges) < 2:
        return None
    (_, negative_min, negative_max), (_, positive_min, positive_max) = sorted(
        class_ranges
    )
    if negative_max <= positive_min or positive_max <= negative_min:
        return None
    inputs_df = margins.selectExpr(
        KEY, LABEL, "array(struct(0 AS slot, margin AS x)) AS inputs"
    )
    model, fit_result = fit_linear_model(inputs_df, ["margin"], penalty=0)
    slope = model.weights[0] / model.scaler.scales[0]
    return fit_result._replace(
        weights=[slope], intercept=model.intercept - slope * model.scaler.centers[0]
    )


def fit_isotonic(margins: DataFrame) -> list[IsotonicBlock]:
    """Fit an isotonic regression of the label on the margin and return its steps.

    Rows are aggregated by margin first, so a frequent margin cannot cause partition skew. Adjacent
    violators are then pooled within each range partition, leaving few steps to collect and pool again
    on the driver. Collecting more than ``MAX_STEPS`` steps raises an error.
    """
    ship_package(margins.sparkSession)
    sorted_df = (
        count_classes(margins, ["margin"])
        .repartitionByRange("margin")
        .sortWithinPartitions("margin")
    )
    steps_df = sorted_df.selectExpr(
        "margin AS lowest",
        "margin AS highest",
        "positives",
        "positives + negatives AS rows",
    )
    pooled_steps = collect_bounded(
        steps_df.mapInArrow(pool_range, steps_df.schema), MAX_STEPS, "the list of steps"
    )
    return pool_adjacent_violators(sorted(pooled_steps))


def apply_isotonic_steps(
    margins: DataFrame, steps: Sequence[IsotonicBlock], name: str
) -> DataFrame:
    """Add column ``name`` with the default rate of the last step that starts at or below ``margin``.

    Margins below the first step use that step's rate. The column is null if ``steps`` is empty.
    """
    lower_bounds = [step.lowest for step in steps] or [0.0]
    rates = [step.positives / step.rows for step in steps]
    bucketizer = Bucketizer(
        splits=[-math.inf, *lower_bounds, math.inf], inputCol=name, outputCol="_step"
    )
    # Bucketizer orders -0.0 below 0.0; adding zero normalises it to 0.0.
    bucketed_df = bucketizer.transform(margins.withColumn(name, col("margin") + 0.0))
    rate = get(constant(rates[:1] + rates, "array<double>"), col("_step").cast("int"))
    return bucketed_df.withColumn(name, rate).drop("_step")
