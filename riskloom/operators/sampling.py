"""Deterministic, exact-size holdout splits and cross-validation folds, and class weights."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, when, xxhash64

from riskloom.schemas import KEY, LABEL

SEED = 42
TEST_FRACTION = 0.2

_BITS_PER_PASS = 8


def with_holdout(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> tuple[DataFrame, int]:
    """Flag exactly ceil(``test_fraction`` * n) rows as ``is_test`` and also return that count.

    The applicants with the lowest seeded id hashes are held out, so the split does not depend on
    labels, row order or partitioning, and the input rows are not shuffled. Rows with the same id
    are assigned to the same split.
    """
    if not 0 <= test_fraction <= 1:
        raise ValueError("the holdout share must be from 0 to 1")
    id_hash = _seeded_id_hash(seed)
    row_count = df.count()
    test_count = math.ceil(
        Fraction(test_fraction).limit_denominator(10_000) * row_count
    )
    if test_count == 0:
        return df.withColumn("is_test", lit(False)), 0
    (cutoff,) = _find_hashes_at_ranks(
        df.select(id_hash.alias("hash")), row_count, [test_count]
    )
    return df.withColumn("is_test", id_hash <= cutoff), test_count


def with_folds(df: DataFrame, num_folds: int = 5, seed: int = SEED) -> DataFrame:
    """Assign each applicant a ``fold`` from 0 to ``num_folds`` - 1. Fold sizes differ by at most one."""
    id_hash = _seeded_id_hash(seed)
    row_count = df.count()
    ranks = [
        math.ceil(Fraction(fold * row_count, num_folds))
        for fold in range(1, num_folds)
        if row_count
    ]
    cutoffs = _find_hashes_at_ranks(df.select(id_hash.alias("hash")), row_count, ranks)
    return df.withColumn(
        "fold", sum(((id_hash > cutoff).cast("int") for cutoff in cutoffs), lit(0))
    )


def _seeded_id_hash(seed: int) -> Column:
    """Hash the seed and then the id. Hashing a single 64-bit id last is one-to-one, so ids never collide."""
    return xxhash64(lit(seed), col(KEY).cast("bigint"))


def _find_hashes_at_ranks(
    hashes: DataFrame, row_count: int, ranks: Sequence[int]
) -> list[int]:
    """Return the hashes at the given one-based ranks in ascending order, using radix selection.

    Each pass counts the hashes by their leading bits to find the bucket containing each rank, and the
    next pass filters to those buckets. A hundred billion rows take five passes over the id column.
    """
    low_bits = 64
    max_bucket_size = row_count
    selected_prefixes = []
    while ranks and low_bits:
        low_bits = (
            0
            if max_bucket_size <= 2**_BITS_PER_PASS
            else max(0, low_bits - _BITS_PER_PASS)
        )
        bucket = shiftright("hash", low_bits)
        prefixes, sizes = zip(*sorted(hashes.groupBy(bucket).count().collect()))
        cumulative_sizes = list(accumulate(sizes))
        bucket_indices = [bisect_left(cumulative_sizes, rank) for rank in ranks]
        skipped_counts = list(
            accumulate(
                0 if i in bucket_indices else size for i, size in enumerate(sizes)
            )
        )
        ranks = [rank - skipped_counts[i] for rank, i in zip(ranks, bucket_indices)]
        selected_prefixes = [prefixes[i] for i in bucket_indices]
        max_bucket_size = max(sizes[i] for i in bucket_indices)
        hashes = hashes.filter(bucket.isin(selected_prefixes))
    return selected_prefixes


def positive_class_weight(positives: int, negatives: int) -> float | None:
    """Return the positive-class weight that balances the classes, or None if either class is absent."""
    return negatives / positives if positives and negatives else None


def class_counts(df: DataFrame) -> tuple[int, int]:
    """Return the counts of defaults and non-defaults."""
    positives, negatives = df.selectExpr(
        f"count_if({LABEL} = 1)", f"count_if({LABEL} = 0)"
    ).first()
    return positives, negatives


def with_class_weights(df: DataFrame) -> DataFrame:
    """Add a ``weight`` column that balances the classes. It is null if either class is absent."""
    weight = positive_class_weight(*class_counts(df))
    if weight is None:
        return df.withColumn("weight", lit(None).cast("double"))
    return df.withColumn("weight", when(col(LABEL) == 1, weight).otherwise(1.0))
