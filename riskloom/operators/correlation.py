"""Pairwise Pearson correlations, each computed over the rows where both values are finite.

MLlib's correlation matrix cannot skip missing values, and one SQL aggregate per pair would mean
thousands of aggregates. Instead, each task accumulates partial sums in a few small matrices,
which Spark then adds up.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get

from riskloom.functions import sql_text
from riskloom.functions.constants import constant
from riskloom.operators.frames import aggregate_each_column
from riskloom.session import ship_package

_SUM_COLUMNS = ("n", "a", "b", "aa", "bb", "ab")

# Variation this small relative to the sum of squares is rounding error, so the column is treated as constant.
_VARIANCE_EPSILON = 1e-12


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``feature_a``, ``feature_b``, ``shared_rows`` and ``correlation`` for pairs with a defined correlation.

    ``df`` is scanned twice: values are first centred on their column's median, which keeps the sums
    of squares numerically stable for large, tightly clustered or outlying values.
    """
    ship_package(df.sparkSession)
    columns = sorted(columns, key=str.upper)
    medians_df = aggregate_each_column(
        df,
        columns,
        median=lambda column: f"percentile_approx({sql_text.finite_or_null_sql(column)}, 0.5, 100)",
    )
    shifts = np.array([row.median or 0.0 for row in medians_df.collect()])
    values_df = df.selectExpr(
        *(f"double({sql_text.name(column)})" for column in columns)
    )
    schema = "first int, second int, " + ", ".join(
        f"{name} double" for name in _SUM_COLUMNS
    )
    sums_df = (
        values_df.mapInArrow(partial(_sum_products, shifts), schema)
        .groupBy("first", "second")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .selectExpr(
            "*",
            "aa - try_divide(a * a, n) AS spread_a",
            "bb - try_divide(b * b, n) AS spread_b",
        )
    )
    feature_names = constant([column.upper() for column in columns], "array<string>")
    return sums_df.filter(
        f"spread_a > {_VARIANCE_EPSILON} * aa AND spread_b > {_VARIANCE_EPSILON} * bb"
    ).select(
        get(feature_names, "first").alias("feature_a"),
        get(feature_names, "second").alias("feature_b"),
        expr("bigint(n) AS shared_rows"),
        expr(
            "try_divide(ab - try_divide(a * b, n), sqrt(spread_a) * sqrt(spread_b)) AS correlation"
        ),
    )


def _sum_products(
    shifts: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    num_columns = len(shifts)
    totals = np.zeros((4, num_columns, num_columns))
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_finite = np.isfinite(values)
        x = np.where(is_finite, values - shifts[:, None], 0)
        mask = is_finite.astype(float)
        totals += [mask @ mask.T, x @ mask.T, (x * x) @ mask.T, x @ x.T]
    count, sum_x, sum_xx, sum_xy = totals
    pairs = np.triu_indices(num_columns, 1)
    sums = [
        matrix[pairs] for matrix in (count, sum_x, sum_x.T, sum_xx, sum_xx.T, sum_xy)
    ]
    yield pa.record_batch(
        [*np.array(pairs, np.int32), *sums], ["first", "second", *_SUM_COLUMNS]
    )
