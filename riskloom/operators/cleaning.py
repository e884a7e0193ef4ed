"""Normalise missing values and drop sparse columns."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions import sql_text
from riskloom.operators.frames import aggregate_each_column
from riskloom.schemas import KEY, LABEL

MIN_NON_NULL_FRACTION = 0.7


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every column; a single NaN would otherwise propagate into sums and maxima."""
    return df.selectExpr(
        *(
            f"{sql_text.nan_to_null_sql(name, dtype)} AS {sql_text.name(name)}"
            for name, dtype in df.dtypes
        )
    )


def infinite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and positive or negative infinity with null in every column."""
    float_columns = [
        name for name, dtype in df.dtypes if dtype in sql_text.FLOATING_TYPES
    ]
    return df.withColumns(
        {name: expr(sql_text.finite_or_null_sql(name)) for name in float_columns}
    )


def compute_completeness(
    df: DataFrame, columns: Sequence[str], min_fraction: float = MIN_NON_NULL_FRACTION
) -> DataFrame:
    """Count the non-missing values in each column and flag whether their fraction reaches ``min_fraction``."""
    dtypes = dict(df.dtypes)
    counts_df = aggregate_each_column(
        df,
        columns,
        row_count=lambda column: "count(*)",
        filled=lambda column: f"count({sql_text.nan_to_null_sql(column, dtypes[column])})",
    )
    # Compare with integer arithmetic so that rounding never drops a column exactly at the threshold.
    threshold = Fraction(min_fraction).limit_denominator(10_000)
    return counts_df.selectExpr(
        "*",
        "try_divide(filled, row_count) AS filled_share",
        f"filled * {threshold.denominator} >= row_count * {threshold.numerator} AS kept",
    )


def get_dense_columns(
    df: DataFrame, columns: Sequence[str], min_fraction: float = MIN_NON_NULL_FRACTION
) -> list[str]:
    """Return the ``columns`` populated in at least ``min_fraction`` of the rows, preserving order."""
    if not columns:
        return []
    dense_features = {
        row.feature
        for row in compute_completeness(df, columns, min_fraction).collect()
        if row.kept
    }
    return [column for column in columns if column.upper() in dense_features]


def drop_sparse_columns(
    df: DataFrame,
    min_fraction: float = MIN_NON_NULL_FRACTION,
    always_keep: Sequence[str] = (KEY, LABEL),
) -> DataFrame:
    """Drop columns populated in less than ``min_fraction`` of the rows, except those in ``always_keep``."""
    retained_columns = {*always_keep, *get_dense_columns(df, df.columns, min_fraction)}
    return df.drop(*(column for column in df.columns if column not in retained_columns))
