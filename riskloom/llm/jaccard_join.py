"""Near-duplicate detection using a Jaccard similarity self-join on word shingles.

Documents with identical shingle sets are first collapsed into one node. An LSH forest selects the candidate
blocks of nodes to compare, and their similarities are computed exactly. Each task counts the links it finds
and emits only a spanning forest of them. The core of a dense group of near-duplicates is provably a
clique, so its pairs are counted without being compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from riskloom.llm.batches import configure_python_tasks, iter_with_memory_cleanup
from riskloom.llm.block_links import (
    CORES_SCHEMA,
    LINKS_SCHEMA,
    find_core,
    verify_blocks,
)
from riskloom.llm.components import connected_components
from riskloom.llm.expressions import text_or_empty
from riskloom.llm.lsh_forest import LshForest
from riskloom.llm.rows import broadcast_if_small, unwrap_rows
from riskloom.llm.shingles import compute_shingle_sets
from riskloom.storage import checkpoint_as_parquet


def link_documents(
    docs: DataFrame, forest: LshForest = LshForest(), shingle_size: int = 5
) -> DataFrame:
    """Link documents whose Jaccard similarity meets the forest's threshold, returning one row per document.

    ``class_id`` is the smallest ``doc_id`` in the document's cluster (connected component), and ``class_size``
    is the size of that cluster. ``n_links`` counts the other documents linked to it directly, and ``n_copies``
    counts those with an identical shingle set.

    A text with fewer than ``shingle_size`` words has one shingle. Null and blank texts are duplicates of each other.
    Every row counts as a document, even if its ID is duplicated or null; a cluster with only null IDs has a null
    ``class_id``. Other columns are ignored. ``docs`` is scanned up to three times.
    """
    members_df, clusters_df = _cluster_documents(
        docs, forest, shingle_size, count_links=True
    )
    return members_df.join(clusters_df, "set_key").select(
        "row_key.doc_id",
        col("keeper.doc_id").alias("class_id"),
        "n_links",
        "n_copies",
        "class_size",
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LshForest = LshForest(), shingle_size: int = 5
) -> DataFrame:
    """Keep one full row per ``link_documents`` cluster, choosing the smallest ID with nulls last."""
    members_df, clusters_df = _cluster_documents(
        docs, forest, shingle_size, count_links=False
    )
    key_counts_df = (
        members_df.join(clusters_df.filter("class_size > 1"), "set_key")
        .groupBy("row_key", "keeper")
        .count()
    )
    duplicates_df = checkpoint_as_parquet(
        key_counts_df.filter("row_key <> keeper OR count > 1")
    )
    keyed_df = docs.select(struct("*").alias("row"), _build_row_key())
    deduped_df = keyed_df.join(
        broadcast_if_small(duplicates_df.select("row_key")), "row_key", "anti"
    )
    tied_keys_df = duplicates_df.filter("row_key = keeper").select("row_key")
    if not tied_keys_df.isEmpty():
        deduped_df = deduped_df.unionByName(
            keyed_df.join(broadcast_if_small(tied_keys_df), "row_key").dropDuplicates(
                ["row_key"]
            )
        )
    return unwrap_rows(deduped_df)


def _build_row_key() -> Column:
    """Build a join key that does not assume ``doc_id`` is unique and that sorts the row to keep first."""
    return struct(
        col("doc_id").isNull().alias("lacks_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    ).alias("row_key")


def _cluster_documents(
    docs: DataFrame, forest: LshForest, shingle_size: int, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``set_key``, and each ``set_key``'s cluster and, optionally, link count."""
    configure_python_tasks(docs.sparkSession)
    texts_df = docs.select(_build_row_key(), text_or_empty("text").alias("text"))
    signatures_df = checkpoint_as_parquet(
        _compute_signatures(texts_df, forest, shingle_size)
    )
    representative = F.min(struct("row_key", "size", "signature", "digest")).alias(
        "first"
    )
    shingle_sets_df = checkpoint_as_parquet(
        signatures_df.groupBy("set_key")
        .agg(representative, count("*").alias("copies"))
        .select(
            "set_key", "copies", "first.*", monotonically_increasing_id().alias("node")
        )
    )
    links_df = checkpoint_as_parquet(
        _find_links(
            texts_df, shingle_sets_df, forest, shingle_size, chained=not count_links
        )
    )

    nodes_df = checkpoint_as_parquet(
        shingle_sets_df.select("node", "set_key", "copies", "row_key")
        .join(connected_components(links_df.select("node", "root")), "node", "left")
        .join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .withColumn("component", coalesce("component", "node"))
    )
    clusters_df = nodes_df.groupBy("component").agg(
        F.min("row_key").alias("keeper"), F.sum("copies").alias("class_size")
    )
    assignments_df = nodes_df.join(
        checkpoint_as_parquet(clusters_df), "component"
    ).selectExpr(
        "set_key",
        "keeper",
        "class_size",
        "copies - 1 AS n_copies",
        "copies - 1 + zeroifnull(links) AS n_links",
    )
    return signatures_df.select("row_key", "set_key"), (
        assignments_df if count_links else assignments_df.drop("n_links")
    )


def _compute_signatures(
    texts_df: DataFrame, forest: LshForest, shingle_size: int
) -> DataFrame:
    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_with_memory_cleanup(batches):
            hashes, offsets = compute_shingle_sets(batch["text"], shingle_size)
            set_keys = pa.array(
                [
                    xxh3_128_digest(hashes[start:stop])
                    for start, stop in pairwise(offsets)
                ]
            )
            columns = [
                batch["row_key"],
                set_keys,
                pa.array(np.diff(offsets)),
                *forest.sign(hashes, offsets),
            ]
            yield pa.record_batch(
                columns, ["row_key", "set_key", "size", "signature", "digest"]
            )

    key_type = texts_df.schema["row_key"].dataType.simpleString()
    return texts_df.mapInArrow(
        compute_batch_signatures,
        f"row_key {key_type}, set_key binary, size long, signature binary, digest binary",
    )


def _find_links(
    texts_df: DataFrame,
    shingle_sets_df: DataFrame,
    forest: LshForest,
    shingle_size: int,
    chained: bool,
) -> DataFrame:
    """Return rows of a ``node``, a ``root`` in the same cluster and a partial count of the node's ``links``.

    With ``chained``, cores cover more of each dense block. The clusters are the same, but links are overcounted.
    """
    members_df = forest.members(shingle_sets_df)
    dense_members_df = checkpoint_as_parquet(
        members_df.filter("crowded").select("node", "block")
    )
    dense_blocks = _repartition_and_group(
        _join_texts(dense_members_df, texts_df, shingle_sets_df), "block"
    )
    cores_df = checkpoint_as_parquet(
        dense_blocks.applyInArrow(
            lambda table: find_core(table, forest.threshold, shingle_size, chained),
            CORES_SCHEMA,
        )
    )
    core_totals_df = checkpoint_as_parquet(
        cores_df.groupBy("core").agg(
            F.min("node").alias("root"), F.sum("copies").alias("total")
        )
    )
    core_links_df = cores_df.join(core_totals_df, "core").selectExpr(
        "node", "root", "total - copies AS links"
    )

    candidates_df = checkpoint_as_parquet(
        forest.candidates(members_df, cores_df).join(
            cores_df.drop("copies"), "node", "left"
        )
    )
    pair_keys = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    block_pairs = _repartition_and_group(
        _join_texts(candidates_df, texts_df, shingle_sets_df).withColumns(pair_keys),
        *pair_keys,
    )
    return core_links_df.union(
        block_pairs.applyInArrow(
            lambda table: verify_blocks(table, forest.threshold, shingle_size),
            LINKS_SCHEMA,
        )
    )


def _join_texts(
    nodes_df: DataFrame, texts_df: DataFrame, shingle_sets_df: DataFrame
) -> DataFrame:
    """Join each node to its text. Rescanning the texts is cheaper than persisting every document's shingles."""
    node_keys_df = broadcast_if_small(
        shingle_sets_df.select("row_key", "node", "copies").join(
            nodes_df, "node", "semi"
        )
    )
    return (
        texts_df.join(node_keys_df, "row_key")
        .drop("row_key")
        .dropDuplicates(["node"])
        .join(nodes_df, "node")
    )


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Repartition and group by ``keys``.

    An explicit partition count stops AQE from coalescing partitions that compress well but are slow to process.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    ).groupBy(*keys)
