"""Lookup joins that handle skew from hot or null join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from riskloom.operators.frames import collect_bounded, create_small_df

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
NUM_SALTS = 4096


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a stored or cached table is within the broadcast limit, measured by its size as JSON."""
    size_bytes = table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_LIMIT_BYTES


def broadcast_bounded(table: DataFrame, limit: int, description: str) -> DataFrame:
    """Broadcast a table whose size is independent of data volume, raising if it has more than ``limit`` rows."""
    rows = collect_bounded(table, limit, description)
    return broadcast(create_small_df(table.sparkSession, rows, table.schema.toDDL()))


def salted_lookup_join(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join ``rows`` to a lookup table of any size that has one row per join key.

    Rows are salted with a hash of ``spread_by``. A lookup row is replicated only for the salts that
    occur with its key, so a rare key costs one copy and a hot key is distributed across the cluster.
    ``rows`` is scanned twice and should be cheap to read.
    """
    salted_df = rows.withColumn("_salt", pmod(xxhash64(spread_by), lit(NUM_SALTS)))
    replicated_df = (
        salted_df.select(*join_keys, "_salt").distinct().join(table, list(join_keys))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], "left").drop("_salt")


def lookup_join(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join with a broadcast join if ``table`` is within the broadcast limit, or a salted join otherwise."""
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(join_keys), "left")
    return salted_lookup_join(rows, table, join_keys, spread_by)
