"""Ranks, running totals and exact order statistics without a single-task sort.

A window over a whole table, or over one large group, runs in one task. These operators instead
range-partition the rows, process each partition independently, and sort only the per-partition
subtotals.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from riskloom.functions.constants import constant
from riskloom.operators.joins import broadcast_bounded
from riskloom.operators.score_runs import accumulate
from riskloom.session import ship_package
from riskloom.storage import checkpoint

RANGE_ID = "_range"
MAX_SUBTOTALS = 500_000


def partition_by_range(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Range-partition the rows by ``order_by`` and add the ascending partition id as ``RANGE_ID``.

    The partition bounds are sampled, so checkpoint the result before reading it twice.
    """
    return df.repartitionByRange(*order_by).withColumn(RANGE_ID, spark_partition_id())


def with_row_index(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> tuple[DataFrame, int]:
    """Add a zero-based row index and also return the row count. ``order_by`` must have no ties."""
    sorted_df = partition_by_range(df, order_by).sortWithinPartitions(*order_by)
    indexed_df = checkpoint(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_stats = sorted(
        indexed_df.groupBy(RANGE_ID).agg(F.min(output_col), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][RANGE_ID] + 1 if partition_stats else 0)
    row_count = 0
    for partition_id, min_id, partition_size in partition_stats:
        offsets[partition_id] = row_count - min_id
        row_count += partition_size
    row_index = F.col(output_col) + get(constant(offsets, "array<bigint>"), RANGE_ID)
    return indexed_df.withColumn(output_col, row_index).drop(RANGE_ID), row_count


def with_deciles(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add each row's decile, from 1 to 10. ``order_by`` must have no ties."""
    indexed_df, row_count = with_row_index(df, order_by, output_col)
    return indexed_df.withColumn(
        output_col, expr(f"int(10 * {output_col} DIV {max(row_count, 1)} + 1)")
    )


def with_running_totals(
    counts_df: DataFrame, by: Sequence[str], order_by: str, count_cols: Sequence[str]
) -> DataFrame:
    """Add ``running_<col>`` (including the current row) and ``total_<col>`` per group for each count column.

    ``counts_df`` must have one row per group and ``order_by`` value, no nulls in ``by``, and non-negative
    integer counts. Groups may be of any size but must be few, such as features or models, because their
    subtotals are broadcast. The input is shuffled once, and each sorted partition is summed locally.
    """
    ship_package(counts_df.sparkSession)
    sorted_df = partition_by_range(counts_df, [*by, order_by]).sortWithinPartitions(
        *by, order_by
    )
    schema = ", ".join(
        [sorted_df.schema.toDDL(), *(f"running_{col} long" for col in count_cols)]
    )
    return _add_partition_offsets(
        sorted_df.mapInArrow(partial(accumulate, count_cols), schema), by, count_cols
    )


def with_running_count(
    df: DataFrame, by: Sequence[str], order_by: str, count_col: str
) -> DataFrame:
    """Compute ``with_running_totals`` for a new ``count_col`` of ones, without a Python worker."""
    sorted_df = partition_by_range(df, [*by, order_by]).sortWithinPartitions(
        *by, order_by
    )
    indexed_df = sorted_df.withColumns(
        {count_col: lit(1), f"running_{count_col}": monotonically_increasing_id()}
    )
    return _add_partition_offsets(indexed_df, by, [count_col])


def _add_partition_offsets(
    df: DataFrame, by: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Convert per-partition running totals into per-group running totals."""
    checkpointed_df = checkpoint(df)
    subtotals = checkpointed_df.groupBy(*by, RANGE_ID).agg(
        *(F.sum(col).alias(col) for col in count_cols),
        # The contribution of preceding groups to this partition's running total.
        *(expr(f"min(running_{col} - {col}) AS foreign_{col}") for col in count_cols),
    )
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(RANGE_ID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = subtotals.select(
        *by,
        RANGE_ID,
        *(
            (
                zeroifnull(F.sum(col).over(preceding_window)) - F.col(f"foreign_{col}")
            ).alias(f"shift_{col}")
            for col in count_cols
        ),
        *(F.sum(col).over(group_window).alias(f"total_{col}") for col in count_cols),
    )
    return (
        checkpointed_df.join(
            broadcast_bounded(offsets, MAX_SUBTOTALS, "the list of subtotals"),
            [*by, RANGE_ID],
        )
        .withColumns(
            {
                f"running_{col}": expr(f"shift_{col} + running_{col}")
                for col in count_cols
            }
        )
        .drop(RANGE_ID, *(f"shift_{col}" for col in count_cols))
    )


def exact_quantiles(df: DataFrame, by: Sequence[str], num_bins: int) -> DataFrame:
    """Return the exact quantiles that split each group's non-null ``value`` column into ``num_bins`` bins.

    These are the distinct values at ranks ceil(k * n / num_bins) for k from 1 to ``num_bins`` - 1.
    ``running_rows`` counts the values at or below each quantile and ``total_rows`` is n.
    """
    value_counts = (
        df.filter("value IS NOT NULL")
        .groupBy(*by, "value")
        .agg(count("*").alias("rows"))
    )
    cumulative_df = with_running_totals(value_counts, by, "value", ["rows"])
    previous_quantile = f"(running_rows - rows) * {num_bins} DIV total_rows"
    current_quantile = (
        f"least(running_rows * {num_bins} DIV total_rows, {num_bins - 1})"
    )
    return cumulative_df.filter(f"{current_quantile} > {previous_quantile}").drop(
        "rows"
    )
