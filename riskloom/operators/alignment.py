"""Align table rows and requests with a linear model's ordered feature list.

A feature takes the value of the numeric field with the same name; otherwise 1 if a string field
one-hot encodes to it as ``NAME_value``; otherwise 0. Rows and requests produce the same sparse
*inputs*: an array of (``slot``, ``x``), where ``slot`` is the zero-based feature index and omitted
features are 0. The cost per row scales with its number of fields, not the length of the feature list.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_repeat,
    coalesce,
    concat,
    expr,
    get,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    sort_array,
    struct,
    transform,
    transform_values,
    try_element_at,
    when,
)

from riskloom.functions import lending, sql_text
from riskloom.functions.constants import lookup_position
from riskloom.operators.encoding import indicator_name
from riskloom.operators.frames import get_numeric_columns, get_string_columns

INPUTS_TYPE = "array<struct<slot:int,x:double>>"


def build_numeric_inputs(df: DataFrame, features: Sequence[str]) -> dict[int, str]:
    """Return a SQL expression for each numeric feature, keyed by slot. Null, NaN and infinity become 0."""
    slots = _build_slot_index(features)
    return {
        slots[column.upper()]: f"coalesce({sql_text.finite_or_null_sql(column)}, 0D)"
        for column in get_numeric_columns(df)
        if column.upper() in slots
    }


def build_indicator_inputs(df: DataFrame, features: Sequence[str]) -> Column:
    """One-hot encode a table's string columns as sparse inputs."""
    numeric_columns = {column.upper() for column in get_numeric_columns(df)}
    slots = {
        feature: slot
        for feature, slot in _build_slot_index(features).items()
        if feature not in numeric_columns
    }
    indicator_names = [
        indicator_name(lit(column.upper()), expr(sql_text.name(column)))
        for column in get_string_columns(df)
        if any(feature.startswith(f"{column.upper()}_") for feature in slots)
    ]
    distinct_names = array_distinct(array(*indicator_names).cast("array<string>"))
    return F.filter(
        _encode_indicators(distinct_names, slots),
        lambda entry: entry["slot"].isNotNull(),
    )


def align_columns(df: DataFrame, features: Sequence[str]) -> Column:
    """Build the sparse inputs for each row of a table."""
    numeric_sql = ", ".join(
        f"struct({slot}, {x})" for slot, x in build_numeric_inputs(df, features).items()
    )
    return concat(
        expr(f"CAST(array({numeric_sql}) AS {INPUTS_TYPE})"),
        build_indicator_inputs(df, features),
    )


def align_fields(
    features: Sequence[str], numbers_col: str = "numbers", texts_col: str = "texts"
) -> Column:
    """Build the non-zero inputs of validated requests, sorted so that field order cannot affect the score."""
    slots = _build_slot_index(features)

    def encode_numeric(name: Column, x: Column) -> Column:
        x = when(name == "DAYS_EMPLOYED", lending.sentinel_to_zero(x)).otherwise(x)
        return struct(lookup_position(name, slots).alias("slot"), x.alias("x"))

    indicator_names = map_values(transform_values(texts_col, indicator_name))
    inputs = concat(
        map_values(transform_values(numbers_col, encode_numeric)),
        _encode_indicators(array_except(indicator_names, map_keys(numbers_col)), slots),
    )
    return sort_array(
        F.filter(inputs, lambda entry: entry["slot"].isNotNull() & (entry["x"] != 0))
    )


def to_dense(inputs: Column, num_features: int) -> Column:
    """Convert sparse inputs to a dense vector of length ``num_features``."""

    def densify(values_by_slot: Column) -> Column:
        zeros = array_repeat(lit(0.0), num_features)
        return transform(
            zeros,
            lambda zero, slot: coalesce(try_element_at(values_by_slot, slot), zero),
        )

    # The single-element array makes Spark build the map once per row instead of once per slot.
    return get(transform(array(map_from_entries(inputs)), densify), 0)


def _build_slot_index(features: Sequence[str]) -> dict[str, int]:
    return {feature: slot for slot, feature in enumerate(features)}


def _encode_indicators(names: Column, slots: Mapping[str, int]) -> Column:
    active_value = lit(1.0).alias("x")
    return transform(
        names,
        lambda name: struct(lookup_position(name, slots).alias("slot"), active_value),
    )
