"""Sharding by jump consistent hashing (Lamping and Veach, 2014), implemented as Spark expressions.

A row's shard depends only on its key and the number of shards. Scaling from n to n + 1 shards moves
about 1 / (n + 1) of the rows, all of them to the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    expr,
    floor,
    lit,
    raise_error,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from riskloom.llm.expressions import let
from riskloom.llm.rows import wrap_with_row_number, unwrap_rows

MAX_SHARDS = 1 << 20
# A key needs about ln(num_shards) jumps. Exceeding this limit has probability below 1e-70 and raises an error.
MAX_JUMPS = 128
# The multiplier of the paper's 64-bit linear congruential generator.
LCG_MULTIPLIER = 2862933555777941757
LOW_32_BITS_MASK = (1 << 32) - 1


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard id of a 64-bit key, matching the reference algorithm for the same key bits."""
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must be from 1 to {MAX_SHARDS:,}")

    def make_accumulator(state: Column, shard: Column, target: Column) -> Column:
        return struct(
            state.alias("state"),
            shard.cast("long").alias("shard"),
            target.cast("long").alias("target"),
        )

    def jump(acc: Column, _: Column) -> Column:
        def advance(state: Column) -> Column:
            jump_factor = lit(float(1 << 31)) / (shiftrightunsigned(state, 33) + 1)
            return make_accumulator(
                state, acc.target, floor((acc.target + 1) * jump_factor)
            )

        return when(
            acc.target < num_shards, let(_next_state(acc.state), advance)
        ).otherwise(acc)

    def finish(acc: Column) -> Column:
        return (
            when(acc.target < num_shards, raise_error("a key made too many jumps"))
            .otherwise(acc.shard)
            .cast("int")
        )

    jumps = sequence(lit(1), lit(min(num_shards, MAX_JUMPS)))
    return aggregate(
        jumps, make_accumulator(key.cast("long"), lit(0), lit(0)), jump, finish
    )


def _next_state(state: Column) -> Column:
    """Compute ``state * LCG_MULTIPLIER + 1`` modulo 2^64 in 32-bit halves, because ANSI mode raises on overflow."""
    multiplier_high, multiplier_low = divmod(LCG_MULTIPLIER + (1 << 31), 1 << 32)
    multiplier_low -= 1 << 31
    high = shiftrightunsigned(state, 32)
    low = state.bitwiseAND(LOW_32_BITS_MASK)
    result_low = low * multiplier_low + 1
    result_high = (
        shiftright(result_low, 32)
        + (high * multiplier_low).bitwiseAND(LOW_32_BITS_MASK)
        + (low * multiplier_high).bitwiseAND(LOW_32_BITS_MASK)
    )
    return shiftleft(result_high, 32).bitwiseOR(result_low.bitwiseAND(LOW_32_BITS_MASK))


def compute_shard_id(key: str, num_shards: int) -> Column:
    """Return the shard id for a key column. Keys are hashed as strings, so type widening does not move rows."""
    return jump_hash(xxhash64(col(key).cast("string")), num_shards)


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its contiguous zero-based index within the shard in key order.

    No shard has to be processed by a single task. Rows with duplicate keys share a shard but get distinct
    slots; null is treated as a regular key and sorts first. Other columns are preserved unless their names
    collide with an output column.
    """
    keyed_df = df.select(
        struct("*").alias("source"),
        compute_shard_id(key, num_shards).alias("shard"),
        col(key).alias("key"),
    )
    indexed_df = wrap_with_row_number(keyed_df, ["shard", "key"]).select(
        col("row.source").alias("row"), "row.shard", "place"
    )
    offsets_df = indexed_df.groupBy("shard").agg(F.min("place").alias("start"))
    return unwrap_rows(
        indexed_df.join(broadcast(offsets_df), "shard"),
        shard=col("shard"),
        slot=expr("place - start"),
    )


def find_rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when shards are added, with their ``old_shard`` and new ``shard``."""
    if new_num_shards < num_shards:
        raise ValueError("shards can only be appended")
    assignments_df = df.withColumns(
        {
            "old_shard": compute_shard_id(key, num_shards),
            "shard": compute_shard_id(key, new_num_shards),
        }
    )
    return assignments_df.filter(col("shard") >= num_shards)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new Parquet directory, partitioned by shard with files sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
