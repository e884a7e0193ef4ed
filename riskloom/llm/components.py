"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, expr, posexplode

from riskloom.storage import checkpoint_as_parquet


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, identified by its smallest node.

    Component roots are omitted from the output. Neighbours are pre-aggregated to their minimum before any
    shuffle, so a high-degree node's adjacency list is never collected. Each iteration is checkpointed to
    shared storage.
    """
    edges_df = _canonicalize_edges(edges_df)
    while not _is_star_forest(edges_df):
        parents_df = _get_min_neighbours(edges_df).toDF("low", "lower")
        large_star_df = edges_df.join(parents_df, "low", "left").select(
            "high", coalesce("lower", "low").alias("low")
        )
        with_min_df = large_star_df.join(_get_min_neighbours(large_star_df), "high")
        edges_df = _canonicalize_edges(
            with_min_df.select(explode(array("high", "low")), "lowest")
        )
    return edges_df.toDF("node", "component")


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    no_self_loops_df = edges_df.toDF("a", "b").filter("a <> b")
    return checkpoint_as_parquet(
        no_self_loops_df.selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        ).distinct()
    )


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbour."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    return (
        endpoints_df.groupBy("node")
        .agg(expr("max(is_high) = 1 AND count(*) > 1").alias("open"))
        .filter("open")
        .isEmpty()
    )
