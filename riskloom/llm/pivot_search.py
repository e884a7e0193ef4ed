"""Exact top-k search by inner product, with pivot-table elimination (Micó, Oncina and Vidal, 1994).

For any pivot p, |d(q, p) - d(x, p)| is a lower bound on d(q, x). Since 2 q.x = |q|² + |x|² - d(q, x)²,
the largest of these lower bounds gives an upper bound on the score. Candidates are scored in descending
order of upper bound until the next bound is below the k-th best score.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from riskloom.llm.batches import (
    configure_python_tasks,
    matrix_to_list_array,
    flatten_lists,
)
from riskloom.storage import checkpoint_as_parquet

# Below this squared norm, every inner product fits in int64. Larger vectors use arbitrary-precision Python ints.
WIDE_SQUARED_NORM_THRESHOLD = float(1 << 62)
# Every double of at least this magnitude is an integer.
EXACT_DOUBLE_LIMIT = float(1 << 52)
# Enough bytes to hold the signed inner product of any two arrays of doubles.
WIDE_SCORE_BYTES = 264
# Bounds are relaxed by this fraction of the distances involved to allow for float32 rounding error.
ROUNDING_TOLERANCE = 1e-6
INITIAL_STEP_SIZE = 64
MATCHES_SCHEMA = (
    "query_no long, query_id long, vec_id long, score long, overflow binary"
)


def quantize(vector: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` as a double for each component, or null if the product is null or non-finite."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < EXACT_DOUBLE_LIMIT, floor(scaled)).when(
            F.abs(scaled) < math.inf, scaled
        )

    return transform(vector, quantize_component)


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``vector`` (integers or integral doubles), dropping rows with null or non-finite values."""
    is_floating = dict(df.dtypes).get("vector") in ("array<float>", "array<double>")
    vector = col("vector").cast("array<double>" if is_floating else "array<long>")
    typed_df = df.select(col("vec_id").cast("long"), vector)
    return typed_df.filter(
        col("vec_id").isNotNull()
        & forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    )


@dataclass(frozen=True)
class PivotIndex:
    """An index of all valid vectors and their ``distances`` to the pivots."""

    table: DataFrame
    pivots: np.ndarray

    @classmethod
    def build(
        cls, vectors: DataFrame, pivots: int = 32, sample_rows: int = 2048
    ) -> PivotIndex:
        """Index the ``vec_id`` and ``vector`` columns, selecting pivots from at most ``sample_rows`` rows."""
        rows = filter_valid_vectors(vectors)
        # Downsample before the limit so that each task of a large table does not emit a full sample.
        id_hash = xxhash64("vec_id")
        stride = max(1, vectors.count() // sample_rows)
        sample = (
            rows.filter(id_hash % stride == 0)
            .orderBy(id_hash)
            .limit(sample_rows)
            .toArrow()
        )
        points = _to_padded_matrix(sample["vector"].combine_chunks()).astype(float)
        # Exclude very large vectors: rounding error in distances to such a pivot would loosen every row's bounds.
        pivot_vectors = _select_farthest_pivots(
            points[np.square(points).sum(axis=1) < WIDE_SQUARED_NORM_THRESHOLD], pivots
        )
        return cls(
            checkpoint_as_parquet(_with_pivot_distances(rows, pivot_vectors)),
            pivot_vectors,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own_id: bool = True,
        block_rows: int = 8192,
        block_queries: int = 2048,
    ) -> DataFrame:
        """Return up to ``k`` top-scoring matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Queries and indexed rows are cogrouped by block, so neither side is broadcast or collected. Ties are
        broken by ascending id. Rows and queries dropped by ``filter_valid_vectors`` are excluded, and shorter
        vectors are zero-padded. Neither side is deduplicated: each duplicate row is a separate candidate, and
        each duplicate query gets its own results. ``skip_own_id`` excludes rows with the same id as the query.
        Other columns are ignored. Ranks are exact at any vector magnitude; ``score`` is null if it overflows int64.
        """
        queries_df = checkpoint_as_parquet(
            _with_pivot_distances(filter_valid_vectors(queries), self.pivots)
        )
        num_row_blocks = max(1, -(-self.table.count() // block_rows))
        num_query_blocks = max(1, -(-queries_df.count() // block_queries))

        def group_by_tile(
            df: DataFrame,
            block_col: str,
            num_blocks: int,
            other_block_col: str,
            num_other_blocks: int,
        ):
            bucketed_df = df.withColumn(
                block_col, pmod(xxhash64("serial"), lit(num_blocks)).cast("int")
            )
            replicated_df = bucketed_df.withColumn(
                other_block_col, explode(sequence(lit(0), lit(num_other_blocks - 1)))
            )
            # An explicit partition count stops AQE from coalescing tiles that are small but expensive to process.
            num_partitions = min(
                num_row_blocks * num_query_blocks * 2,
                int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            )
            return replicated_df.repartition(
                num_partitions, "query_block", "row_block"
            ).groupBy("query_block", "row_block")

        matches_df = (
            group_by_tile(
                queries_df, "query_block", num_query_blocks, "row_block", num_row_blocks
            )
            .cogroup(
                group_by_tile(
                    self.table,
                    "row_block",
                    num_row_blocks,
                    "query_block",
                    num_query_blocks,
                )
            )
            .applyInArrow(
                lambda left, right: _search_tile(left, right, k, skip_own_id),
                MATCHES_SCHEMA,
            )
        )
        rank_window = Window.partitionBy("query_no").orderBy(
            desc("overflow"), desc("score"), "vec_id"
        )
        rank = row_number().over(rank_window)
        return matches_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)


def _to_padded_matrix(lists: pa.Array, min_width: int = 0) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with one row per list."""
    values, offsets = flatten_lists(lists)
    sizes = np.diff(offsets)
    matrix = np.zeros((len(sizes), sizes.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def _select_farthest_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal of the sample, starting from the origin."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.linalg.norm(sample, axis=1)
    while len(pivots) < max_pivots and min_distances.any():
        pivots.append(sample[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.array(pivots)


def _with_pivot_distances(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    configure_python_tasks(rows.sparkSession)

    @arrow_udf("array<float>")
    def compute_distances(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            vectors = _to_padded_matrix(batch, pivots.shape[1]).astype(float)
            padded_pivots = np.pad(
                pivots, [(0, 0), (0, vectors.shape[1] - pivots.shape[1])]
            )
            distances = np.stack(
                [np.linalg.norm(vectors - pivot, axis=1) for pivot in padded_pivots],
                axis=1,
            )
            # Clipping can only reduce the difference between two distances, so the bounds still hold.
            yield matrix_to_list_array(
                np.minimum(distances, np.finfo(np.float32).max).astype(np.float32)
            )

    return rows.withColumns(
        {
            "distances": compute_distances("vector"),
            "serial": monotonically_increasing_id(),
        }
    )


class PivotBlock:
    """A block of indexed rows searched within one task. ``scored`` counts the inner products computed."""

    def __init__(self, rows: pa.Table):
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = _to_padded_matrix(rows["vector"].combine_chunks())
        self.scored = 0
        self._squared_norms = np.square(self.vectors, dtype=float).sum(axis=1)
        self._is_wide = self._squared_norms >= WIDE_SQUARED_NORM_THRESHOLD
        self._narrow = np.where(self._is_wide[:, None], 0, self.vectors).astype(
            np.int64
        )
        self._by_pivot = np.ascontiguousarray(
            _to_padded_matrix(rows["distances"].combine_chunks()).T
        )
        self._farthest = self._by_pivot.max(axis=0).astype(float)

    def score_caps(self, query: np.ndarray, distances: np.ndarray) -> np.ndarray:
        diffs = self._by_pivot - distances[:, None]
        lower_bounds = np.abs(diffs, out=diffs).max(axis=0) - ROUNDING_TOLERANCE * (
            self._farthest + distances.max()
        )
        squared_norm_sums = self._squared_norms + np.square(query, dtype=float).sum()
        return (
            squared_norm_sums * (1 + ROUNDING_TOLERANCE)
            - np.maximum(lower_bounds, 0) ** 2
        ) / 2

    def _scores(self, indices: np.ndarray, query: np.ndarray) -> np.ndarray:
        if (
            self._is_wide[indices].any()
            or np.square(query, dtype=float).sum() >= WIDE_SQUARED_NORM_THRESHOLD
        ):
            to_python_int = np.frompyfunc(int, 1, 1)
            return to_python_int(self.vectors[indices]) @ to_python_int(query)
        return self._narrow[indices] @ query.astype(np.int64)

    def best(
        self, query: np.ndarray, distances: np.ndarray, k: int, skip: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the block's top ``k`` rows, scoring candidates in batches of doubling size."""
        upper_bounds = self.score_caps(query, distances)
        candidates = np.argsort(-upper_bounds)
        if skip is not None:
            candidates = candidates[self.ids[candidates] != skip]
        ids = scores = np.empty(0, np.int64)
        batch_size = max(INITIAL_STEP_SIZE, k)
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            ids = np.append(ids, self.ids[batch])
            scores = np.append(
                scores, self._scores(batch, query[: self.vectors.shape[1]])
            )
            if len(scores) >= k:
                kth_score = np.partition(scores, -k)[-k]
                ids = ids[scores >= kth_score]
                scores = scores[scores >= kth_score]
                candidates = candidates[
                    upper_bounds[candidates]
                    >= min(max(kth_score, -sys.float_info.max), sys.float_info.max)
                ]
            self.scored += len(batch)
            batch_size *= 2
        order = np.lexsort((ids, -scores))[:k]
        return ids[order], scores[order]


def _search_tile(
    queries: pa.Table, rows: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    matches = [np.empty((4, 0), np.int64)]
    if len(queries) and len(rows):
        block = PivotBlock(rows)
        vectors = _to_padded_matrix(
            queries["vector"].combine_chunks(), block.vectors.shape[1]
        )
        distances = _to_padded_matrix(queries["distances"].combine_chunks())
        for i, (serial, query_id) in enumerate(
            zip(queries["serial"].to_pylist(), queries["vec_id"].to_pylist())
        ):
            ids, scores = block.best(
                vectors[i], distances[i], k, query_id if skip_own_id else None
            )
            matches.append(
                np.stack(
                    [
                        np.full_like(ids, serial),
                        np.full_like(ids, query_id),
                        ids,
                        scores,
                    ]
                )
            )
    *keys, scores = np.concatenate(matches, axis=1)
    columns = [*(key.astype(np.int64) for key in keys), *_encode_scores(scores)]
    return pa.table(columns, ["query_no", "query_id", "vec_id", "score", "overflow"])


def _encode_scores(scores: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Return int64 scores (null on overflow) and a binary key that sorts overflowed scores above or below the rest."""
    limits = np.iinfo(np.int64)
    bias = 1 << 8 * WIDE_SCORE_BYTES - 1
    fits_int64 = (limits.min <= scores) & (scores <= limits.max)
    overflow = [b"\x80"] * len(scores)
    for i in np.flatnonzero(~fits_int64):
        overflow[i] = (scores[i] + bias).to_bytes(WIDE_SCORE_BYTES, "big")
    return pa.array(
        np.where(fits_int64, scores, 0).astype(np.int64), mask=~fits_int64
    ), pa.array(overflow, pa.binary())
