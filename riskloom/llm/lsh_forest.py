"""Candidate generation for a Jaccard join using a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree is a trie over its own band of the signatures, and a bucket holds the sets that share a prefix.
Two sets of similarity s share a prefix of d digits with probability s^d. The prefixes start at full
length and are shortened, tree by tree, until a pair at the threshold is found with the target recall.

The recall target assumes that depths are independent of where a pair collides, so likely matches do not
affect depth selection. Hot buckets of dissimilar sets do. A pair that shares a passage with the sets in
such a bucket is only guaranteed the recall of full-length prefixes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from riskloom.llm.batches import (
    to_binary_array,
    flatten_texts,
    concat_ranges,
    slice_by_size,
    flatten_lists,
)
from riskloom.llm.rows import broadcast_if_small
from riskloom.storage import checkpoint_as_parquet

DIGIT_BYTES = 2
SHINGLES_PER_PASS = 1 << 16
PAIRS_PER_PASS = 1 << 16
# Larger buckets are split into parts, and each pair of parts is compared in its own tile.
PART_SETS = 2048
# Minimum size at which a bucket or tile is considered hot and worth checking for near-duplicate clusters.
CROWD_SETS = 128
# Approximate number of sets sampled from a hot bucket to estimate its fraction of false-positive pairs.
MAX_SAMPLED_SETS = 32
# Near-duplicates form hot buckets in at least this fraction of the trees. Texts sharing one passage rarely do.
HOT_TREE_FRACTION = 1 / 8
# Each pair of blocks is verified in a single task, so these limits bound the block size.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 1 << 19
# Added to the cost of every depth reduction so that only hot buckets affect the choice. If individual
# pairs did, the forest would keep long prefixes exactly where those pairs were about to collide.
BASE_COST = 1_000_000
# Fraction of the false-negative budget allocated to the prefilter on whole signatures.
PREFILTER_MISS_RATE = 0.1


@dataclass(frozen=True)
class LshForest:
    """A forest of ``trees`` tries, at most ``depth`` digits deep, that finds pairs at ``threshold`` with ``recall``."""

    threshold: float = 0.8
    recall: float = 0.99999
    trees: int = 32
    depth: int = 8
    seed: int = 42

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not self._reaches_recall([1] * self.trees):
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall} at {self.threshold}"
            )

    def sign(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.Array, pa.Array]:
        """Compute each set's signature (16 bits per MinHash) and digest (2 bits per MinHash)."""
        multipliers = (
            np.random.PCG64(self.seed)
            .random_raw(self.trees * self.depth)
            .astype(np.uint32)
            | 1
        )
        minhashes = np.empty((len(multipliers), len(offsets) - 1), np.uint32)
        for chunk in slice_by_size(np.diff(offsets), SHINGLES_PER_PASS):
            values = (
                hashes[offsets[chunk.start] : offsets[chunk.stop]] >> np.uint64(32)
            ).astype(np.uint32) | 1
            starts = offsets[chunk] - offsets[chunk.start]
            permuted = np.empty_like(values)
            for row, multiplier in zip(minhashes, multipliers):
                np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted),
                    starts,
                    out=row[chunk],
                )
        # A minimum has few high bits set, so rehash it before truncating it to a digit.
        digits = np.ascontiguousarray(
            (minhashes * multipliers[:, None] >> 16).T, np.uint16
        )
        padded = np.pad(digits, [(0, 0), (0, -len(multipliers) % 64)])
        digests = np.hstack([np.packbits(padded & bit, axis=1) for bit in (1, 2)])
        return _matrix_to_binary_array(digits), _matrix_to_binary_array(digests)

    def prefix_depths(
        self, false_positives: Mapping[tuple[int, int], float]
    ) -> list[int]:
        """Choose each tree's depth by greedily shortening the cheapest prefix until the recall target is met.

        ``false_positives`` counts the non-matching pairs that share a bucket, by tree and depth. Trees in
        which a common passage creates hot buckets keep long prefixes, and the other trees compensate.
        """
        depths = [self.depth] * self.trees
        min_depth = self._shallowest()

        def marginal_cost(tree: int) -> float:
            depth = depths[tree]
            gain = math.log(
                (1 - self.threshold**depth) / (1 - self.threshold ** (depth - 1))
            )
            return (
                false_positives.get((tree, depth - 1), 0)
                - false_positives.get((tree, depth), 0)
            ) / gain + BASE_COST / depth

        while not self._reaches_recall(depths):
            depths[
                min(
                    (tree for tree, depth in enumerate(depths) if depth > min_depth),
                    key=marginal_cost,
                )
            ] -= 1
        return depths

    def members(self, sets: DataFrame) -> DataFrame:
        """Return the sets that share a bucket, with their ``block`` and a ``crowded`` flag for many near-duplicates.

        ``sets`` is a materialised table of ``node``, ``size``, ``signature`` and ``digest``.
        """
        leaves, buckets = self._tries(sets)
        depths = lit(self.prefix_depths(self._wasted_pairs(sets, leaves, buckets)))

        depth = depths[col("tree")]
        memberships = leaves.withColumn("prefix", _prefix(col("label"), depth)).join(
            buckets.filter(col("depth") == depth), ["tree", "prefix"]
        )
        bucket = struct("tree", "prefix", "sets")
        node_buckets = memberships.groupBy("node").agg(
            F.min("leader").alias("leader"), collect_list(bucket).alias("seats")
        )
        paths = transform(
            depths,
            lambda tree_depth, tree: F.hash(_prefix(self._label(tree), tree_depth)),
        )
        members = checkpoint_as_parquet(
            sets.select("node", "size", "digest", paths.alias("paths")).join(
                node_buckets, "node"
            )
        )
        num_hot_buckets = size(
            F.filter("seats.sets", lambda count: count >= CROWD_SETS)
        )
        return _assign_blocks(members).withColumn(
            "crowded", num_hot_buckets >= HOT_TREE_FRACTION * self.trees
        )

    def candidates(self, members: DataFrame, cores: DataFrame) -> DataFrame:
        """Return rows of ``node``, its ``block`` and a ``partner`` block that contains a candidate match.

        Sets that share buckets share blocks, so a large near-duplicate cluster produces a few rows per member
        rather than one per pair. Nodes with the same ``core`` in ``cores`` need not be compared.
        """
        tiles = _assign_tiles(
            members.join(cores.select("node", "core"), "node", "left")
        )
        return tiles.mapInArrow(
            self._screen, "node long, block long, partner long"
        ).distinct()

    def _reaches_recall(self, depths: Sequence[int]) -> bool:
        return math.prod(1 - self.threshold**depth for depth in depths) <= (
            1 - PREFILTER_MISS_RATE
        ) * (1 - self.recall)

    def _shallowest(self) -> int:
        """Return the minimum depth: one less than the largest uniform depth that meets the recall target."""
        uniform_depth = next(
            depth
            for depth in range(self.depth, 0, -1)
            if self._reaches_recall([depth] * self.trees)
        )
        return max(uniform_depth - 1, 1)

    def _label(self, tree: Column) -> Column:
        band_bytes = self.depth * DIGIT_BYTES
        return substr("signature", tree * band_bytes + 1, lit(band_bytes))

    def _tries(self, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the leaves that collide at the minimum depth, and all non-singleton buckets at that depth or deeper."""
        min_depth = self._shallowest()
        labels = array(*(self._label(lit(tree)) for tree in range(self.trees)))
        entries = sets.select("node", posexplode(labels).alias("tree", "label"))
        entries = entries.withColumn(
            "root", xxhash64("tree", _prefix(col("label"), lit(min_depth)))
        )
        shared_roots = (
            entries.groupBy("root").count().filter("count > 1").select("root")
        )
        leaves = checkpoint_as_parquet(
            entries.join(checkpoint_as_parquet(shared_roots), "root", "semi").drop(
                "root"
            )
        )
        buckets = (
            leaves.withColumn(
                "depth", explode(sequence(lit(min_depth), lit(self.depth)))
            )
            .groupBy(
                "tree", "depth", _prefix(col("label"), col("depth")).alias("prefix")
            )
            .agg(F.count("*").alias("sets"), F.min("node").alias("leader"))
        )
        return leaves, checkpoint_as_parquet(buckets.filter("sets > 1"))

    def _wasted_pairs(
        self, sets: DataFrame, leaves: DataFrame, buckets: DataFrame
    ) -> dict[tuple[int, int], float]:
        """Estimate, by tree and depth, the number of pairs in hot buckets whose digests rule out a match.

        Counting likely matches too would keep prefixes long in exactly the trees where two clusters collide.
        """
        max_differences = self._max_differences()

        @arrow_udf("double")
        def estimate_pruned_fraction(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield pa.array(
                    [
                        _compute_pruned_fraction(digests.values, max_differences)
                        for digests in batch
                    ],
                    pa.float64(),
                )

        bucket_keys = ["tree", "depth", "prefix"]
        # Use the same sampling value at all depths, so a bucket that gains no sets keeps its estimate.
        sample_value = pmod(xxhash64("tree", "node"), lit(1 << 52)) / (1 << 52)
        sampled = (
            leaves.withColumn(
                "depth", explode(sequence(lit(self._shallowest()), lit(self.depth)))
            )
            .withColumn("prefix", _prefix(col("label"), col("depth")))
            .join(
                broadcast_if_small(buckets.filter(col("sets") >= CROWD_SETS)),
                bucket_keys,
            )
            .filter(sample_value * col("sets") < MAX_SAMPLED_SETS)
            .join(sets.select("node", "digest"), "node")
            .groupBy(*bucket_keys, "sets")
            .agg(collect_list("digest").alias("digests"))
            .withColumn("share", estimate_pruned_fraction("digests"))
        )
        false_positives = sampled.groupBy("tree", "depth").agg(
            expr("sum(share * sets / 2 * (sets - 1))")
        )
        return {
            (tree, depth): num_pairs
            for tree, depth, num_pairs in false_positives.collect()
        }

    def _max_differences(self) -> int:
        """Return the digest Hamming distance that a pair at the threshold exceeds only within the miss budget."""
        num_digits = self.trees * self.depth
        mismatch_prob = 0.75 * (1 - self.threshold)
        pmf = np.ones(1)
        for _ in range(num_digits):
            pmf = np.convolve(pmf, [1 - mismatch_prob, mismatch_prob])
        miss_budget = PREFILTER_MISS_RATE * (1 - self.recall)
        return num_digits - sum(tail <= miss_budget for tail in accumulate(pmf[::-1]))

    def _screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Filter each tile's pairs by size ratio and digest distance, dropping those seen in an earlier tree."""
        max_differences = self._max_differences()
        for batch in _rebatch_by_tile(batches):
            nodes, sizes, trees, blocks = (
                batch[name].to_numpy() for name in ("node", "size", "tree", "block")
            )
            digests = (
                flatten_texts(batch["digest"])[0]
                .view(np.uint64)
                .reshape(len(batch), 2, -1)
                .T.copy()
            )
            paths = flatten_lists(batch["paths"])[0].reshape(len(batch), -1).T.copy()
            block_ids, block_indices = np.unique(blocks, return_inverse=True)
            candidate_keys = [np.empty(0, np.int64)]
            for a, b in _iter_candidate_pairs(batch, paths):
                size_mask = (
                    np.minimum(sizes[a], sizes[b]) / np.maximum(sizes[a], sizes[b])
                    >= self.threshold
                )
                a, b = a[size_mask], b[size_mask]
                differences = np.zeros(len(a), np.uint16)
                for low, high in digests:
                    differences += np.bitwise_count(
                        (low[a] ^ low[b]) | (high[a] ^ high[b])
                    )
                a = a[differences <= max_differences]
                b = b[differences <= max_differences]
                for tree in range(trees[a].max(initial=0)):
                    is_new = (trees[a] <= tree) | (paths[tree][a] != paths[tree][b])
                    a, b = a[is_new], b[is_new]
                candidate_keys.append(
                    np.unique(
                        np.append(a, b) * len(block_ids)
                        + block_indices[np.append(b, a)]
                    )
                )
            row, partner = np.divmod(
                np.unique(np.concatenate(candidate_keys)), len(block_ids)
            )
            yield pa.record_batch(
                {
                    "node": nodes[row],
                    "block": blocks[row],
                    "partner": block_ids[partner],
                }
            )


def _prefix(label: Column, depth: Column) -> Column:
    return substr(label, lit(1), depth * DIGIT_BYTES)


def _matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix[:1].nbytes
    ).cast(pa.binary())


def _compute_pruned_fraction(digests: pa.Array, max_differences: int) -> float:
    """Return the fraction of digest pairs that differ in more than ``max_differences`` digits."""
    words = flatten_texts(digests)[0].view(np.uint64).reshape(len(digests), 2, -1)
    a, b = np.triu_indices(len(digests), 1)
    differences = np.bitwise_count(
        np.bitwise_or.reduce(words[a] ^ words[b], axis=1)
    ).sum(axis=1)
    return np.count_nonzero(differences > max_differences) / max(len(a), 1)


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition sets with the same ``leader`` (the lowest node in any of their buckets) into bounded blocks."""
    total_size = F.sum(greatest("size", lit(BLOCK_SHINGLES // BLOCK_SETS)))
    block_counts = checkpoint_as_parquet(
        members.groupBy("leader").agg(ceil(total_size / BLOCK_SHINGLES).alias("blocks"))
    )
    return members.join(block_counts, "leader").withColumn(
        "block", expr("xxhash64(leader, pmod(xxhash64(node), blocks))")
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Partition and sort the sets by tile, replicating each part of a large bucket to pair it with every other part.

    A bucket's largest core gets the last parts. These are paired with the remaining parts, but not with each other.
    """
    tile_keys = ["tree", "prefix", "low_part", "high_part"]
    memberships = members.select(
        "node", "size", "digest", "paths", "block", "core", inline("seats")
    )
    core_sizes = (
        memberships.filter("core IS NOT NULL")
        .groupBy("tree", "prefix", "core")
        .agg(F.count("*").alias("sets"))
    )
    largest_cores = core_sizes.groupBy("tree", "prefix").agg(
        F.max(struct("sets", "core")).alias("largest")
    )
    in_core = col("core") == col("largest.core")
    core_size = zeroifnull("largest.sets")
    core_parts, non_core_parts = (
        ceil(num_sets / PART_SETS).cast("int")
        for num_sets in (core_size, col("sets") - core_size)
    )
    salt = F.hash("node")
    return (
        memberships.join(broadcast_if_small(largest_cores), ["tree", "prefix"], "left")
        .filter(non_core_parts > 0)
        .withColumn(
            "part",
            when(in_core, non_core_parts + pmod(salt, core_parts)).otherwise(
                pmod(salt, non_core_parts)
            ),
        )
        .withColumn(
            "other",
            explode(
                sequence(
                    lit(0),
                    when(in_core, non_core_parts).otherwise(non_core_parts + core_parts)
                    - 1,
                )
            ),
        )
        .withColumns(
            {"low_part": least("part", "other"), "high_part": greatest("part", "other")}
        )
        .repartition(
            int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *tile_keys,
        )
        .sortWithinPartitions(*tile_keys, "part")
        .withColumns({"tile": xxhash64(*tile_keys), "side": col("part") - col("other")})
        .select("tile", "side", "tree", "node", "size", "digest", "paths", "block")
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no tile spans two batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        tiles = rows["tile"].to_numpy()
        last_tile_start = int(np.argmax(tiles == tiles[-1]))
        pending = [rows[last_tile_start:]]
        if last_tile_start:
            yield rows[:last_tile_start]
    yield from pending


def _iter_candidate_pairs(
    rows: pa.RecordBatch, paths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of the pairs in each tile, within its single part (side 0) or across its two parts.

    Near-duplicates collide in almost every tree. In large tiles, a bitmask test skips pairs that already
    shared the largest bucket of an earlier tree.
    """
    tiles, sides, trees = (rows[name].to_numpy() for name in ("tile", "side", "tree"))

    def find_run_ends(is_boundary: np.ndarray) -> np.ndarray:
        ends = np.flatnonzero(np.append(is_boundary, True)) + 1
        return np.repeat(ends, np.diff(ends, prepend=0))

    row_indices = np.arange(len(rows))
    is_new_tile = tiles[1:] != tiles[:-1]
    partner_starts = np.where(
        sides == 0,
        row_indices + 1,
        find_run_ends(is_new_tile | (sides[1:] != sides[:-1])),
    )
    ends = find_run_ends(is_new_tile)
    pair_counts = ends - partner_starts
    for start in np.flatnonzero(
        np.append(True, is_new_tile) & (ends - row_indices >= CROWD_SETS)
    ):
        tile_rows = row_indices[start : ends[start]]
        bitmasks = _common_path_bitmask(paths[: trees[start], tile_rows])
        for chunk in slice_by_size(
            np.full(np.count_nonzero(pair_counts[tile_rows]), len(tile_rows)),
            4 * PAIRS_PER_PASS,
        ):
            new_pairs = np.flatnonzero(
                (bitmasks[chunk, None] & bitmasks == 0)
                & (tile_rows >= partner_starts[tile_rows[chunk], None])
            )
            yield tile_rows[chunk][new_pairs // len(tile_rows)], tile_rows[
                new_pairs % len(tile_rows)
            ]
        pair_counts[tile_rows] = 0
    for chunk in slice_by_size(pair_counts, PAIRS_PER_PASS):
        yield np.repeat(row_indices[chunk], pair_counts[chunk]), concat_ranges(
            partner_starts[chunk], pair_counts[chunk]
        )


def _common_path_bitmask(paths: np.ndarray) -> np.ndarray:
    """Return a bitmask per set marking the trees, among the first 32, in which it has the most common path."""
    bitmasks = np.zeros(paths.shape[1], np.uint32)
    for tree, tree_paths in enumerate(paths[:32]):
        unique_paths, counts = np.unique(tree_paths, return_counts=True)
        bitmasks[tree_paths == unique_paths[counts.argmax()]] |= np.uint32(1 << tree)
    return bitmasks
