"""Test jump consistent hashing against the published algorithm."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from riskloom.llm.jobs import shard_documents
from riskloom.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_move,
    write_shards,
)
from tests.support import collect_sorted


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_reference_implementation(frame):
    rng = random.Random(5)
    shard_counts = (1, 2, 8, 9, 1000, 2**20)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    result_df = frame(zip(keys), "key long").select(
        *(jump_hash(col("key"), count) for count in shard_counts)
    )
    assert list(map(list, result_df.collect())) == [
        [reference_jump_hash(key, count) for count in shard_counts] for key in keys
    ]
    with pytest.raises(ValueError, match="number of shards"):
        jump_hash(col("key"), 0)


def test_adding_shards_moves_only_proportional_share_of_rows(spark):
    moved_counts_df = (
        find_rows_to_move(spark.range(50_000), 8, 10, "id").groupBy("shard").count()
    )
    assert dict(moved_counts_df.collect()) == {
        8: pytest.approx(5000, rel=0.05),
        9: pytest.approx(5000, rel=0.05),
    }


def test_hot_and_null_keys_get_contiguous_slots_and_are_written(
    spark, frame, folder, like_a_cluster
):
    rows = (
        [(5, "same")] * 300
        + [(None, None)] * 50
        + [(key, "") for key in range(300)]
        + [(1, "x" * 10**6)]
    )
    sharded_df = assign_shards(
        frame(rows).withColumns({"slot": lit("x"), "key": lit("k"), "place": lit("p")}),
        4,
    )
    assert sharded_df.columns == ["doc_id", "text", "key", "place", "shard", "slot"]
    slots_by_shard = defaultdict(list)
    shards_by_doc = defaultdict(set)
    for row in sharded_df.collect():
        slots_by_shard[row.shard].append(row.slot)
        shards_by_doc[row.doc_id].add(row.shard)
    assert sum(map(len, slots_by_shard.values())) == len(rows) and all(
        len(shards) == 1 for shards in shards_by_doc.values()
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )

    write_shards(sharded_df, f"{folder}/shards")
    assert collect_sorted(
        spark.read.parquet(f"{folder}/shards").select(*sharded_df.columns)
    ) == collect_sorted(sharded_df)
    assert assign_shards(frame([]), 4).count() == 0


def test_job_moves_rows_only_to_new_shard(spark, data_dir, documents):
    rows = sorted(shard_documents(spark, data_dir).collect())
    assert [row.size for row in rows] == [
        len(document["text"].encode()) + 1 for document in documents
    ]
    assert {row.shard for row in rows} == set(range(8))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}
