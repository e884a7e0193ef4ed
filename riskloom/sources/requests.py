"""Read scoring requests and write scores and rejected requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, struct, when

from riskloom.operators.frames import require_columns, repartition_small_scan
from riskloom.schemas import KEY, REQUEST_SCHEMA, REQUESTS
from riskloom.sources.tables import file_stream_reader, table_path

REQUEST_FORMATS = ("parquet", "json-log", "json-lines")
SOURCE_FILE = "source_file"


def read_requests(
    spark: SparkSession, path: str, request_format: str = "parquet"
) -> DataFrame:
    """Read requests with the columns ``request_id``, ``requested_at``, ``sk_id_curr`` and ``body``.

    ``parquet`` and ``json-log`` inputs already contain these columns. ``json-lines`` contains one raw
    application per line. Its request ID is a hash of the file path and line content, so identical lines
    in a file are duplicate requests. This format also adds a ``source_file`` column for lineage.
    """
    if request_format == "parquet":
        requests = spark.read.parquet(path)
        require_columns(
            requests, ("request_id", "requested_at", KEY, "body"), "the request log"
        )
        return repartition_small_scan(requests)
    return repartition_small_scan(_load_requests(spark.read, path, request_format))


def read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_requests(spark, table_path(data_dir, REQUESTS))


def read_request_stream(
    spark: SparkSession,
    path: str,
    request_format: str = "parquet",
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream requests from files arriving under ``path``, in the same formats as ``read_requests``."""
    return _load_requests(file_stream_reader(spark, batch_bytes), path, request_format)


def lineage_columns(requests: DataFrame, *extra_columns: str) -> list[str]:
    """Return the columns that trace an output row back to its request. A hashed ID alone is not enough."""
    file_columns = [KEY, SOURCE_FILE] if SOURCE_FILE in requests.columns else []
    return list(dict.fromkeys(["request_id", *extra_columns, *file_columns]))


def _load_requests(reader, path: str, request_format: str) -> DataFrame:
    if request_format == "parquet":
        return reader.schema(REQUEST_SCHEMA).parquet(path)
    if request_format not in REQUEST_FORMATS:
        raise ValueError(
            f"the request format must be one of {', '.join(REQUEST_FORMATS)}"
        )
    lines = reader.text(path).selectExpr(
        "xxhash64(_metadata.file_path, value) AS request_id",
        "CAST(_metadata.file_modification_time AS timestamp_ntz) AS requested_at",
        f"try_cast(get_json_object(value, '$.{KEY.upper()}') AS bigint) AS {KEY}",
        "value AS body",
    )
    lines = lines.filter("body != ''")
    if request_format == "json-lines":
        return lines.withColumn(SOURCE_FILE, col("_metadata.file_path"))
    # Pass a malformed log line through as the request body, so that it is quarantined downstream.
    parsed = from_json("body", REQUEST_SCHEMA)
    parsed_or_raw = when(parsed["request_id"].isNotNull(), parsed).otherwise(
        struct(*lines.columns)
    )
    return lines.select(inline(array(parsed_or_raw)))


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON Lines, overwriting any previous output, and return the written rows."""
    df.write.mode("overwrite").json(path, ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path)
