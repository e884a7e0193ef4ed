"""Read text files as lines with their position in the file, regardless of how files are split across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from riskloom.operators.joins import lookup_join
from riskloom.storage import checkpoint


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each LF-delimited ``line`` of each ``file`` under ``path``, including blank lines.

    Sorting by ``block`` and ``serial`` gives the line order within a file. ``serial`` is not stable across scans,
    so materialize the result before reusing it. As usual, Spark skips names that start with ``_`` or ``.``.
    """
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS serial",
        "value AS line",
    )


def with_line_numbers(materialized_lines: DataFrame) -> DataFrame:
    """Replace ``block`` and ``serial`` with a 1-based ``line_no``. Only the per-block line counts are sorted."""
    blocks = materialized_lines.groupBy("file", "block").agg(
        F.min("serial").alias("first"), count("*").alias("lines")
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file").orderBy("block")
    ) - col("lines")
    offsets = checkpoint(
        blocks.select("file", "block", (lines_before + 1 - col("first")).alias("shift"))
    )
    with_offsets = lookup_join(
        materialized_lines, offsets, ["file", "block"], spread_by="serial"
    )
    return with_offsets.withColumn("line_no", expr("serial + shift")).drop(
        "block", "serial", "shift"
    )
