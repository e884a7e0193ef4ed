"""Streaming ingestion of CSV deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.frames import cached
from riskloom.sources import csv_files
from riskloom.sources.tables import table_path
from riskloom.streaming.running import start_stream


def start_csv_loading(
    deliveries: DataFrame, table: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that appends a loan table's typed records with their ``file_id`` and quarantines invalid ones."""
    records = csv_files.parse_delivery_records(
        deliveries.filter(col("table_name") == table)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as validated_df:
            outputs = {
                "quarantine": csv_files.get_rejected_records(validated_df),
                table: csv_files.get_accepted_rows(
                    validated_df, table, keep=("file AS file_id",)
                ),
            }
            for name, df in outputs.items():
                df.write.mode("overwrite").parquet(
                    f"{table_path(output_dir, name)}/batch={batch_id}"
                )

    return start_stream(
        csv_files.validate_records(records), write_batch, output_dir, interval
    )
