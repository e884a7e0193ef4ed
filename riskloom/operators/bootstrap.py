"""Bootstrap confidence intervals for the AUC.

Uses the Poisson bootstrap, the usual form for distributed data (Chamandy et al., 2012): each
applicant gets a Poisson(1) weight in each replicate. The scores are sorted once and all
replicates are aggregated in the same pass, so rows are not duplicated per replicate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    lit,
    percentile,
    stddev,
    when,
    xxhash64,
)

from riskloom.functions.draws import random_bits
from riskloom.operators.metrics import merge_score_runs, pair_fraction
from riskloom.operators.ordering import RANGE_ID, partition_by_range
from riskloom.operators.sampling import SEED
from riskloom.schemas import KEY, LABEL
from riskloom.session import ship_package

REPLICATES = 200

_RUN_KEYS = ["model_name", "tie_winner", RANGE_ID]
_RUN_SCHEMA = (
    f"model_name string, tie_winner int, {RANGE_ID} int,"
    " replicate int, positives double, negatives double, wins double"
)


def bootstrap_auc(
    scored_df: DataFrame, score: str, replicates: int = REPLICATES, seed: int = SEED
) -> DataFrame:
    """Compute the exact AUC, its standard error and a 95% percentile interval per ``model_name``.

    All models use the same replicates. ``scored_df`` is scanned twice.
    """
    ship_package(scored_df.sparkSession)
    # Ties count as 0.5, which equals averaging the AUC with ties broken in favour of each class.
    # Both sort orders can be partitioned anywhere, even within a score shared by a third of the rows.
    exploded_df = scored_df.select(
        "model_name",
        score,
        LABEL,
        xxhash64(lit(seed), KEY).alias("draw"),
        explode(lit([0, 1])).alias("tie_winner"),
    )
    sort_keys = [
        "model_name",
        "tie_winner",
        score,
        col(LABEL) == col("tie_winner"),
        "draw",
    ]
    runs_df = (
        partition_by_range(exploded_df, sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInPandas(partial(_aggregate_weighted_runs, replicates), _RUN_SCHEMA)
    )
    auc_df = (
        merge_score_runs(runs_df, ["model_name", "replicate", "tie_winner"], RANGE_ID)
        .groupBy("model_name", "replicate")
        .agg(avg(pair_fraction("wins")).alias("value"))
    )
    resampled_auc = when(col("replicate") > 0, col("value"))
    return auc_df.groupBy("model_name").agg(
        F.max(when(col("replicate") == 0, col("value"))).alias("auc"),
        stddev(resampled_auc).alias("std_error"),
        percentile(resampled_auc, 0.025).alias("auc_low"),
        percentile(resampled_auc, 0.975).alias("auc_high"),
    )


def _aggregate_weighted_runs(
    replicates: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Aggregate a sorted partition into one run per run key and replicate. Replicate 0 is the original sample."""
    poisson_cdf = np.cumsum(
        [math.exp(-1) / math.factorial(count) for count in range(10)]
    )
    weight_lookup = np.searchsorted(
        poisson_cdf * 2**16, np.arange(2**16) + 0.5
    ).astype(float)
    runs: dict[tuple, np.ndarray] = {}
    for batch in batches:
        for run_key, group in batch.groupby(_RUN_KEYS, sort=False):
            bits = random_bits(
                group["draw"].to_numpy()[:, None], np.arange(replicates // 4 + 1)
            )
            weights = weight_lookup[bits.view(np.uint16)[:, : replicates + 1]]
            weights[:, 0] = 1
            positives = weights * group[LABEL].to_numpy()[:, None]
            negatives = weights - positives
            run = runs.setdefault(run_key, np.zeros((3, replicates + 1)))
            wins = positives * (run[1] + negatives.cumsum(axis=0))
            run += [positives.sum(axis=0), negatives.sum(axis=0), wins.sum(axis=0)]
    for run_key, run in runs.items():
        totals = dict(zip(("positives", "negatives", "wins"), run))
        keys = dict(zip(_RUN_KEYS, run_key))
        yield pd.DataFrame({**keys, "replicate": np.arange(replicates + 1), **totals})
