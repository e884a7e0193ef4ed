"""General DataFrame helpers: schema checks, reshaping, bounded collection and parallelism."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, expr, inline, inline_outer, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StringType, StructType

from riskloom.functions import sql_text
from riskloom.session import overridden


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"{description} lacks the columns {', '.join(missing)}")


def get_string_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def get_numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def unpivot_columns(
    df: DataFrame, id_columns: Sequence[str], columns: Sequence[str], data_type: str
) -> DataFrame:
    """Unpivot ``columns`` to long format: ``id_columns``, ``feature`` (upper-cased column name) and ``value``."""
    names = ", ".join(sql_text.string(column.upper()) for column in columns)
    values = ", ".join(
        f"CAST({sql_text.name(column)} AS {data_type})" for column in columns
    )
    # Building a wide array inside the generator would produce a method too large for the JVM to compile.
    packed_df = df.where(lit(bool(columns))).selectExpr(
        *id_columns, f"CAST(array({values}) AS array<{data_type}>) AS _values"
    )
    exploded_df = packed_df.selectExpr(
        *id_columns, "posexplode_outer(_values) AS (_column, value)"
    )
    feature_expr = f"CAST(array({names}) AS array<string>)[_column] AS feature"
    return exploded_df.selectExpr(*id_columns, feature_expr, "value")


def aggregate_each_column(
    df: DataFrame,
    columns: Sequence[str],
    *group_by: Column,
    **aggregates: Callable[[str], str],
) -> DataFrame:
    """Compute the given SQL aggregates, returning one row per group and column with its name in ``feature``."""

    def build_agg_struct(column: str) -> Column:
        fields = (
            f"{aggregate(column)} AS {name}" for name, aggregate in aggregates.items()
        )
        return expr(
            f"struct({sql_text.string(column.upper())} AS feature, {', '.join(fields)})"
        )

    return (
        df.groupBy(*group_by)
        .agg(array(*map(build_agg_struct, columns)).alias("rows"))
        .select(inline_outer("rows"))
    )


def block_filter_pushdown(df: DataFrame) -> DataFrame:
    """Pass the rows unchanged through a generator that blocks predicate pushdown.

    A filter pushed below a projection duplicates that projection's expressions, which for parsed
    JSON or CSV means parsing every row several times.
    """
    return df.select(inline(array(struct("*"))))


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan with few partitions across all cores. Larger inputs are returned unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism, *keys)
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse across actions and unpersist it on exit."""
    # Without this setting, AQE cannot coalesce the small shuffle partitions of a cached plan.
    with overridden(
        df.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"{description} has more than {limit:,} rows")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, such as model parameters or a report, without running Python tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
