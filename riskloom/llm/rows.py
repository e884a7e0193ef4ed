"""Helpers for passing input rows through an operator without column name collisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from riskloom.operators.ordering import with_row_index
from riskloom.storage import checkpoint_as_parquet

MAX_BROADCAST_KEYS = 500_000
MAX_HOT_KEYS = 4096


def wrap_with_row_number(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Wrap each row in a ``row`` struct and add ``place``, a contiguous zero-based row number in ``order_by`` order.

    Ties are broken by a checkpointed unique id, so equal rows are spread across tasks and the numbering
    is stable across task retries.
    """
    checkpointed_df = checkpoint_as_parquet(
        df.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("serial")
        )
    )
    indexed_df, _ = with_row_index(
        checkpointed_df,
        [*(col("row")[column] for column in order_by), "serial"],
        "place",
    )
    return indexed_df.drop("serial")


def unwrap_rows(df: DataFrame, **outputs: Column) -> DataFrame:
    """Select the fields of the ``row`` struct followed by ``outputs``, which replace fields of the same name."""
    passthrough_cols = [
        name for name in df.schema["row"].dataType.names if name.lower() not in outputs
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        *(column.alias(name) for name, column in outputs.items()),
    )


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Checkpoint a table of fixed-width keys and add a broadcast hint if it is small; otherwise joins shuffle."""
    checkpointed_df = checkpoint_as_parquet(keys_df)
    return (
        broadcast(checkpointed_df)
        if checkpointed_df.count() <= MAX_BROADCAST_KEYS
        else checkpointed_df
    )


def skew_aware_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per ``key``, where ``uses`` is the key's frequency in ``rows``.

    A key is hot if it accounts for more than ``1 / MAX_HOT_KEYS`` of all uses, so there are fewer than
    ``MAX_HOT_KEYS`` of them. Hot keys use a broadcast join, and only the remaining keys are shuffled.
    """
    lookup_df = checkpoint_as_parquet(table)
    total_uses = lookup_df.agg(zeroifnull(F.sum("uses"))).first()[0]
    hot_keys_df = broadcast(lookup_df.filter(col("uses") * MAX_HOT_KEYS > total_uses))
    return (
        rows.join(hot_keys_df, key)
        .unionByName(rows.join(hot_keys_df, key, "anti").join(lookup_df, key))
        .drop("uses")
    )
