"""Ordinal and one-hot encoding of string columns.

Levels are stored in a lookup table and joined, so columns can have any cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from riskloom.functions.constants import lookup_position
from riskloom.operators.cleaning import get_dense_columns
from riskloom.operators.frames import get_string_columns, unpivot_columns
from riskloom.operators.joins import lookup_join
from riskloom.operators.ordering import with_row_index, with_running_count
from riskloom.schemas import KEY

_LEVEL_KEYS = ["feature", "value"]


def get_categorical_columns(df: DataFrame) -> list[str]:
    """Return the string columns with enough non-null values to be used as features."""
    return get_dense_columns(df, get_string_columns(df))


def indicator_name(feature: Column, value: Column) -> Column:
    """Build the indicator name ``FEATURE_value``, keeping the value verbatim. A null value returns null."""
    return concat(feature, lit("_"), value)


def count_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row ``count`` for each ``feature`` and non-null ``value``."""
    return (
        unpivot_columns(df, [], columns, "string")
        .filter("value IS NOT NULL")
        .groupBy(*_LEVEL_KEYS)
        .count()
    )


def fit_category_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign each column's levels a zero-based ``code`` in code-point order, along with the ``level_count``."""
    levels_df = count_levels(df, columns).select(*_LEVEL_KEYS)
    return with_running_count(levels_df, ["feature"], "value", "levels").selectExpr(
        *_LEVEL_KEYS,
        "int(running_levels - 1) AS code",
        "int(total_levels) AS level_count",
    )


def apply_category_codes(
    df: DataFrame, columns: Sequence[str], codes_df: DataFrame
) -> DataFrame:
    """Return one row per applicant and column with its category code; null and unseen values get -1."""
    level_counts = dict(
        codes_df.filter("code = 0").select("feature", "level_count").collect()
    )
    unpivoted_df = unpivot_columns(df, [KEY], columns, "string")
    return lookup_join(
        unpivoted_df, codes_df.drop("level_count"), _LEVEL_KEYS, spread_by=KEY
    ).select(
        KEY,
        "feature",
        coalesce("code", lit(-1)).alias("code"),
        zeroifnull(lookup_position(col("feature"), level_counts)).alias("level_count"),
    )


def fit_indicators(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign each level an indicator ``name`` and ``position``, ordered by column and then by code point."""
    column_indices = {column.upper(): index for index, column in enumerate(columns)}
    levels_df = count_levels(df, columns).select(*_LEVEL_KEYS)
    indexed_df, _ = with_row_index(
        levels_df,
        [lookup_position(col("feature"), column_indices), "value"],
        "position",
    )
    name = indicator_name(col("feature"), col("value"))
    return indexed_df.select(
        *_LEVEL_KEYS, col("position").cast("int"), name.alias("name")
    )


def apply_indicators(
    df: DataFrame, columns: Sequence[str], indicators_df: DataFrame
) -> DataFrame:
    """One-hot encode each applicant as a sparse vector: the positions and names of the active indicators."""
    if not columns:
        df = df.withColumn("_no_text", lit(None))
        columns = ["_no_text"]
    joined_df = lookup_join(
        unpivot_columns(df, [KEY], columns, "string"),
        indicators_df,
        _LEVEL_KEYS,
        spread_by=KEY,
    )
    matched_indicator = when(col("position").isNotNull(), struct("position", "name"))
    return (
        joined_df.groupBy(KEY)
        .agg(sort_array(collect_list(matched_indicator)).alias("hot"))
        .selectExpr(KEY, "hot.position AS hot_positions", "hot.name AS hot_names")
        .withColumn("width", lit(indicators_df.count()).cast("int"))
    )
