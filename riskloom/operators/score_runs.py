"""Arrow functions that run on sorted partitions. Imports are kept minimal so that Python workers start quickly."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def join_runs(
    by: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive score runs into one row per group within each sorted batch.

    The last four columns are a run's positive count, negative count, concordant pair count
    (pairs in which the positive outranks the negative) and score sum.
    """
    for batch in batches:
        is_group_start = np.arange(len(batch)) == 0
        for column in by:
            codes = (
                batch[column]
                .dictionary_encode(null_encoding="encode")
                .indices.to_numpy()
            )
            is_group_start[1:] |= codes[1:] != codes[:-1]
        group_starts = np.flatnonzero(is_group_start)
        positives, negatives, concordant, score_sum = (
            column.to_numpy() for column in batch.columns[-4:]
        )
        negatives_below = negatives.cumsum() - negatives
        concordant = concordant + positives.astype(float) * (
            negatives_below - negatives_below[group_starts][is_group_start.cumsum() - 1]
        )
        totals = (
            np.add.reduceat(column, group_starts)
            for column in (positives, negatives, concordant, score_sum)
        )
        yield pa.record_batch(
            [*batch.take(group_starts).columns[:-4], *totals], schema=batch.schema
        )


def accumulate(
    counts: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append ``running_<col>``, the cumulative sum within the partition, for each column in ``counts``."""
    output_cols = [f"running_{col}" for col in counts]
    offsets = np.zeros((len(counts), 1), np.int64)
    for batch in filter(len, batches):
        running_totals = offsets + np.cumsum(
            [batch[col].to_numpy() for col in counts], axis=1, dtype=np.int64
        )
        offsets = running_totals[:, -1:]
        yield pa.record_batch(
            [*batch.columns, *running_totals], [*batch.schema.names, *output_cols]
        )


class IsotonicBlock(NamedTuple):
    """A contiguous score interval with a single fitted default rate."""

    lowest: float
    highest: float
    positives: int
    rows: int


def pool_adjacent_violators(
    blocks: Iterable[tuple[float, float, int, int]],
) -> list[IsotonicBlock]:
    """Merge score-ordered blocks until their rates are strictly increasing. Rates are compared as exact fractions."""
    pooled: list[IsotonicBlock] = []
    for min_score, max_score, positives, row_count in blocks:
        while (
            pooled and pooled[-1].positives * row_count >= positives * pooled[-1].rows
        ):
            previous = pooled.pop()
            min_score = previous.lowest
            positives = previous.positives + positives
            row_count = previous.rows + row_count
        pooled.append(IsotonicBlock(min_score, max_score, positives, row_count))
    return pooled


def pool_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply ``pool_adjacent_violators`` to a sorted partition, keeping only the pooled blocks in memory."""
    if blocks := pool_adjacent_violators(
        block for batch in batches for block in zip(*batch.to_pydict().values())
    ):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*blocks)], list(IsotonicBlock._fields)
        )
