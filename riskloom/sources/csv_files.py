"""Readers for CSV files with headers, stored either one per table row or in directories.

Spark's CSV reader applies a schema by position, supports a single null token and expects all files
to share a header. This module resolves columns from each file's own header. Both readers return
*records* with the columns ``table_name``, ``file``, ``header``, ``positions`` (header indexes of the
declared columns), ``line`` (the raw text) and ``opens`` (whether the line has an unclosed quote).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    get,
    left,
    length,
    lit,
    min_by,
    sequence,
    size,
    transform,
    try_element_at,
    upper,
    when,
    zip_with,
)

from riskloom.functions import csv_fields, sql_text
from riskloom.functions.constants import constant
from riskloom.operators.frames import (
    collect_bounded,
    block_filter_pushdown,
    require_columns,
    repartition_small_scan,
)
from riskloom.operators.joins import lookup_join
from riskloom.schemas import TABLE_SCHEMAS, TableSchema
from riskloom.sources.quoted_lines import merge_multiline_records
from riskloom.sources.text_lines import read_lines
from riskloom.storage import checkpoint, checkpoint_as_parquet

DELIVERY_COLUMNS = ("file_id", "table_name", "content")
LINES_PER_BUNDLE = 2048
MAX_INFERRED_COLUMNS = 10_000


def parse_delivery_records(
    deliveries: DataFrame, schemas: Mapping[str, TableSchema] = TABLE_SCHEMAS
) -> DataFrame:
    """Parse records from a batch or streaming DataFrame that holds one whole file per row.

    Each line is one record. Files are read once and split into chunks of lines, so that parsing
    uses all cores even when there are few files or their sizes are skewed.
    """
    require_columns(deliveries, DELIVERY_COLUMNS, "the CSV deliveries")
    lines = col("lines")
    files_df = deliveries.select(
        "table_name",
        col("file_id").alias("file"),
        csv_fields.split_lines(col("content")).alias("lines"),
    ).withColumn("header", csv_fields.split_fields(get(lines, 0)))
    chunk_starts = sequence(lit(2), size(lines) + 2, lit(LINES_PER_BUNDLE))
    chunk = explode_outer(
        transform(chunk_starts, lambda start: F.slice(lines, start, LINES_PER_BUNDLE))
    )
    chunks_df = _resolve_column_positions(files_df, schemas).withColumn("lines", chunk)
    records_df = (
        chunks_df if chunks_df.isStreaming else repartition_small_scan(chunks_df)
    ).withColumn("line", explode(lines))
    return records_df.drop("lines").withColumn(
        "opens", csv_fields.has_unclosed_quote(col("line"))
    )


def parse_delivery_headers(deliveries: DataFrame) -> DataFrame:
    """Return the ``table_name`` and ``header`` of each delivered file, including files with no records."""
    first_line = get(csv_fields.split_lines(col("content")), 0)
    return deliveries.select(
        "table_name", csv_fields.split_fields(first_line).alias("header")
    )


class StagedFiles(NamedTuple):
    """CSV files staged on shared storage: ``headers`` has one row per file and ``texts`` has all raw lines."""

    headers: DataFrame
    texts: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, paths: Mapping[str, str]) -> StagedFiles:
        """Read every file under each table's path once. Large files are split across tasks.

        Only empty lines are skipped. Quoted fields may span lines, and their line breaks are preserved.
        """
        table_dfs = (
            read_lines(spark, path).withColumn("table_name", lit(table))
            for table, path in paths.items()
        )
        line = col("line")
        staged_df = checkpoint_as_parquet(
            reduce(DataFrame.union, table_dfs).withColumn(
                "opens", csv_fields.has_unclosed_quote(line)
            )
        )
        if not staged_df.filter("opens").isEmpty():
            staged_df = checkpoint_as_parquet(merge_multiline_records(staged_df))
        line_without_cr = when(
            line.endswith("\r"), left(line, length(line) - 1)
        ).otherwise(line)
        lines_df = staged_df.filter(~line.isin("", "\r")).withColumn(
            "line", line_without_cr
        )
        headers_df = (
            lines_df.filter("block = 0")
            .groupBy("table_name", "file")
            .agg(
                csv_fields.split_fields(min_by(line, "serial")).alias("header"),
                F.min("serial").alias("header_serial"),
            )
        )
        return cls(checkpoint(headers_df), lines_df)

    def records(self, schemas: Mapping[str, TableSchema] = TABLE_SCHEMAS) -> DataFrame:
        joined_df = lookup_join(
            repartition_small_scan(self.texts),
            _resolve_column_positions(self.headers, schemas),
            ["table_name", "file"],
            spread_by="serial",
        )
        return joined_df.filter("block > 0 OR serial > header_serial OR opens").drop(
            "block", "serial", "header_serial"
        )


def _resolve_column_positions(
    files_df: DataFrame, schemas: Mapping[str, TableSchema]
) -> DataFrame:
    """Look up the header index of each declared column, once per file rather than once per record."""

    def find_position(column: Column) -> Column:
        return (array_position("header", column["name"]) - 1).cast("int")

    return files_df.withColumn(
        "positions", transform(_declared_columns(schemas), find_position)
    )


def _declared_columns(schemas: Mapping[str, TableSchema]) -> Column:
    """Return an array of (header name, type) structs for the columns declared for the row's table."""
    declared = {
        table: [
            {"name": name.upper(), "type": data_type}
            for name, data_type in schema.items()
        ]
        for table, schema in schemas.items()
    }
    columns_by_table = constant(
        declared, "map<string,array<struct<name:string,type:string>>>"
    )
    return try_element_at(columns_by_table, "table_name")


def validate_records(
    records_df: DataFrame, schemas: Mapping[str, TableSchema] = TABLE_SCHEMAS
) -> DataFrame:
    """Parse each record into ``values`` in schema order. Invalid records get a ``reason`` and keep their raw line."""
    fields = col("fields")

    def get_value(position: Column) -> Column:
        return csv_fields.null_token_to_null(get(fields, position))

    def get_name_if_invalid(value: Column, column: Column) -> Column:
        return when(
            value.isNotNull() & ~csv_fields.is_castable(value, column["type"]),
            column["name"],
        )

    parsed_df = (
        records_df.withColumn("fields", csv_fields.split_fields(col("line")))
        .withColumn("values", transform("positions", get_value))
        .withColumn(
            "unfit",
            array_join(
                zip_with("values", _declared_columns(schemas), get_name_if_invalid),
                ", ",
            ),
        )
    )
    reason = (
        when(col("positions").isNull(), "unknown table")
        .when(col("opens"), "unclosed quote")
        .when(size(fields) > size("header"), "more fields than the header")
        .when(col("unfit") != "", concat(lit("unfit value in "), "unfit"))
    )
    validated_df = parsed_df.select(
        "table_name", "file", "line", "values", reason.alias("reason")
    )
    return block_filter_pushdown(
        validated_df.withColumn("line", when(col("reason").isNotNull(), col("line")))
    )


def get_accepted_rows(
    validated_df: DataFrame,
    table: str,
    schema: TableSchema | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Return one table's valid records as typed columns, preceded by any ``keep`` expressions."""

    def build_cast_expr(index: int, column: str, data_type: str) -> str:
        value = f"values[{index}]"
        if data_type in ("int", "bigint"):
            value = f"CAST({value} AS decimal(20, 0))"
        return f"CAST({value} AS {data_type}) AS {sql_text.name(column)}"

    columns = (schema or TABLE_SCHEMAS[table]).items()
    accepted_df = validated_df.filter(
        (col("table_name") == table) & col("reason").isNull()
    )
    return accepted_df.selectExpr(
        *keep,
        *(build_cast_expr(index, *column) for index, column in enumerate(columns)),
    )


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reason IS NOT NULL").select(
        "table_name", "file", "line", "reason"
    )


def infer_types(headers_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Infer each table's column types as the narrowest of bigint, double and string that fits all values."""
    fields = csv_fields.split_fields(col("line")).alias("fields")
    fields_df = records_df.filter("NOT opens").select("table_name", "header", fields)
    values_df = (
        block_filter_pushdown(fields_df)
        .filter("size(fields) <= size(header)")
        .selectExpr(
            "table_name", "inline(arrays_zip(header, fields)) AS (column_name, value)"
        )
    )
    column_names_df = block_filter_pushdown(headers_df).selectExpr(
        "table_name", "explode(header) AS column_name"
    )
    value = csv_fields.null_token_to_null(col("value"))
    type_rank = (
        when(csv_fields.is_bigint_literal(value), 0)
        .when(csv_fields.is_double_literal(value), 1)
        .when(value.isNotNull(), 2)
    )
    return (
        values_df.select("table_name", "column_name", type_rank.alias("type_no"))
        .unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("table_name", "column_name")
        .agg(
            expr(
                "array('bigint', 'double', 'string')[coalesce(max(type_no), 1)] AS inferred_type"
            ),
            expr("count(type_no) AS filled"),
            expr("count_if(type_no = 2) AS non_numeric"),
        )
    )


def read_csv(
    spark: SparkSession, path: str, declared: TableSchema | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read a CSV file or directory and return (typed rows, rejected records), with lower-case column names.

    Every column that appears in a header is returned. Columns in ``declared`` come first and use the
    declared type; the other types are inferred from all records. The files are read once, and both
    results are derived from a single checkpoint of the parsed records.
    """
    declared = declared or {}
    headers_df, lines_df = StagedFiles.read(spark, {path: path})
    headers_df = headers_df.withColumn(
        "header", transform("header", lambda name: upper(name))
    )
    staged_files = StagedFiles(headers_df, lines_df)
    column_names_df = (
        headers_df.selectExpr("posexplode(header)")
        .groupBy("col")
        .agg(F.min("pos").alias("pos"))
    )
    column_positions = collect_bounded(
        column_names_df.select("pos", "col"),
        MAX_INFERRED_COLUMNS,
        f"the header of {path}",
    )
    header_columns = [name.lower() for _, name in sorted(column_positions)]
    columns = [
        column
        for column in dict.fromkeys([*declared, *header_columns])
        if column in header_columns
    ]
    if not columns:
        raise ValueError(f"{path} has no header")
    if set(columns) - set(declared):
        inferred_types = infer_types(headers_df, staged_files.records({})).collect()
        declared = {
            row.column_name.lower(): row.inferred_type for row in inferred_types
        } | declared
    schemas = {path: {column: declared[column] for column in columns}}
    validated_df = checkpoint_as_parquet(
        validate_records(staged_files.records(schemas), schemas)
    )
    return get_accepted_rows(validated_df, path, schemas[path]), get_rejected_records(
        validated_df
    )
