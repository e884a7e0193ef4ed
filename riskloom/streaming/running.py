"""Start streaming queries and replay stored tables through them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod
from pyspark.sql.streaming import StreamingQuery

from riskloom import storage
from riskloom.operators.frames import repartition_small_scan
from riskloom.session import overridden
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.tables import file_stream_reader

NUM_REPLAY_DELIVERIES = 3

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    output_dir: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``write_batch`` on each micro-batch, resuming from the checkpoint in ``output_dir``.

    With a trigger ``interval`` such as ``"30 seconds"`` the query keeps running; without one it stops
    after processing all available input. After a failure Spark retries the last batch with the same
    batch ID, so ``write_batch`` must be idempotent.

    Per-request or per-applicant state outgrows the heap, so RocksDB is used unless the session
    configures its own state store provider.
    """
    spark = stream_df.sparkSession
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .foreachBatch(write_batch)
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with overridden(
        spark,
        {} if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) else _ROCKSDB_SETTINGS,
    ):
        return writer.trigger(**trigger).start()


def start_upserts(
    aggregated_df: DataFrame,
    table: KeyedTable,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the updated groups of a streaming aggregation into ``table`` on each micro-batch."""

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(updates_df, str(batch_id)):
            # A retried batch must still be evaluated, or Spark would not commit its state.
            updates_df.write.format("noop").mode("append").save()

    return start_stream(aggregated_df, write_batch, output_dir, interval, "update")


def replay(
    df: DataFrame,
    work_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    deliveries: int = NUM_REPLAY_DELIVERIES,
    name: str = "log",
) -> None:
    """Replay a stored table through a streaming job, for a backfill or a test run.

    The rows are moved into ``work_dir/landing`` in several deliveries. For each delivery, the job starts,
    processes all available input and stops, as it would under a scheduler. Rerunning with the same
    ``work_dir`` and ``name`` resumes the replay without delivering any rows twice.
    """
    spark = df.sparkSession
    staging_dir = f"{work_dir}/waiting/{name}"
    landing_dir = f"{work_dir}/landing"
    if not storage.exists(spark, f"{staging_dir}/_complete"):
        delivery_id = pmod(monotonically_increasing_id(), lit(deliveries))
        deliveries_df = repartition_small_scan(df.withColumn("delivery", delivery_id))
        deliveries_df.write.mode("overwrite").partitionBy("delivery").parquet(
            staging_dir
        )
        if not _list_pending_deliveries(spark, staging_dir):
            # Stage one delivery even for an empty table, so that the job creates its outputs.
            df.write.parquet(f"{staging_dir}/delivery=0")
        storage.write_bytes(spark, f"{staging_dir}/_complete", b"")

    # Spark does not coalesce a stream's shuffle partitions, so cap their number up front for small tables.
    max_partitions = max(
        spark.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    )
    shuffle_conf = {
        _SHUFFLE_PARTITIONS_KEY: str(
            min(max_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))
        )
    }
    for delivery_dir in _list_pending_deliveries(spark, staging_dir) or [None]:
        if delivery_dir:
            storage.move(
                spark,
                f"{staging_dir}/{delivery_dir}",
                f"{landing_dir}/{name}/{delivery_dir}",
            )
        stream_df = file_stream_reader(spark).schema(df.schema).parquet(landing_dir)
        with overridden(spark, shuffle_conf):
            query = start_query(stream_df)
        query.awaitTermination()


def _list_pending_deliveries(spark: SparkSession, staging_dir: str) -> list[str]:
    return [
        name
        for name in storage.list_names(spark, staging_dir)
        if name.startswith("delivery=")
    ]
