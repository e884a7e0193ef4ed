"""Discover, read and write the tables in a data directory."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from riskloom import storage
from riskloom.operators.frames import repartition_small_scan
from riskloom.schemas import (
    APPLICATIONS,
    HISTORY_TABLES,
    KEY,
    TABLE_SCHEMAS,
    LOAN_TABLES,
)
from riskloom.session import run_concurrently
from riskloom.sources.csv_files import read_csv

log = logging.getLogger(__name__)

BATCH_BYTES_PER_CORE = 32 << 20


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet``, lowercasing column names and casting loan tables to their declared types.

    The file's schema determines which columns exist. Enforcing the declared schema would silently
    fill missing columns with nulls and hide new columns from the model.
    """
    df = spark.read.parquet(table_path(data_dir, table))
    if any(column != column.lower() for column in df.columns):
        df = df.toDF(*(column.lower() for column in df.columns))
    declared_types = TABLE_SCHEMAS.get(table, {})
    casts = {
        column: col(column).cast(declared_types[column])
        for column, actual_type in df.dtypes
        if declared_types.get(column, actual_type) != actual_type
    }
    return df.withColumns(casts) if casts else df


def find_csv_tables(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Return the path of each loan table stored in ``data_dir`` as ``<table>.csv`` or a directory of CSV files."""
    paths = {}
    for entry in storage.list_names(spark, data_dir):
        table = entry.lower().split(".csv")[0]
        if table in paths:
            raise ValueError(
                f"both {paths[table]} and {entry} could be the table {table}"
            )
        if table in LOAN_TABLES:
            paths[table] = f"{data_dir.rstrip('/')}/{entry}"
    return paths


def read_loan_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = LOAN_TABLES,
    quarantine_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Read loan tables from Parquet, falling back to CSV files with headers.

    Invalid CSV records trigger a warning and are written to ``quarantine_dir``, or to shared storage by default.
    """

    def read_loan_table(table: str) -> DataFrame:
        is_parquet = storage.exists(spark, table_path(data_dir, table))
        csv_paths = {} if is_parquet else find_csv_tables(spark, data_dir)
        if table not in csv_paths:
            df = read_table(spark, data_dir, table)
            # Most per-row work runs on the applications table, after the history tables are joined to it.
            return (
                repartition_small_scan(df, KEY)
                if table == APPLICATIONS and KEY in df.columns
                else df
            )
        df, rejected_df = read_csv(spark, csv_paths[table], TABLE_SCHEMAS[table])
        quarantine_root = storage.resolve_output_dir(spark, quarantine_dir)
        if num_rejected := write_table(rejected_df, quarantine_root, table).count():
            log.warning(
                "%d unusable records are set aside in %s",
                num_rejected,
                table_path(quarantine_root, table),
            )
        return df

    return dict(
        zip(
            tables,
            run_concurrently(
                spark, (partial(read_loan_table, table) for table in tables)
            ),
        )
    )


def read_history_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_loan_tables(spark, data_dir, HISTORY_TABLES)


def file_stream_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Return a file stream reader limited to ``batch_bytes`` per trigger. Excess files are deferred, not dropped."""
    max_bytes = (
        batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_bytes
    )


def write_table(
    df: DataFrame, output_dir: str, table: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``<table>.parquet``, overwriting any previous output, and return the written table."""
    path = table_path(output_dir, table)
    df.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(*df.columns) if partition_by else written_df
