"""Exact and approximate metrics for how well a score separates defaults from non-defaults."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    ln,
    percentile_approx,
    posexplode,
    zeroifnull,
    zip_with,
)

from riskloom.functions.constants import constant
from riskloom.operators.ordering import with_running_totals
from riskloom.operators.score_runs import join_runs
from riskloom.schemas import LABEL
from riskloom.session import ship_package

EARLY_STOPPING_ROUNDS = 50
REPORT_INTERVAL = 50
MIN_PSI_SHARE = 0.0001
PROBABILITY_CLIP = 0.000001
MIN_SCORES_PER_RANGE = 50_000
MAX_SCORES_PER_RANGE = 2_000_000


def count_classes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the defaults (``positives``) and non-defaults (``negatives``) per key."""
    return df.groupBy(*keys).agg(
        expr(f"count_if({LABEL} = 1) AS positives"),
        expr(f"count_if({LABEL} = 0) AS negatives"),
    )


def merge_score_runs(
    runs_df: DataFrame, group_by: Sequence[str], order_by: str, *sum_columns: str
) -> DataFrame:
    """Merge consecutive runs of sorted scores into one run per group.

    A run holds ``positives``, ``negatives`` and ``wins``, the number of pairs in which the positive
    outranks the negative. Merging needs only these totals, because a positive also outranks every
    negative in every lower run.
    """
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs_df.withColumn("beaten", F.sum("negatives").over(preceding_window))
        .groupBy(*group_by)
        .agg(
            expr("zeroifnull(sum(positives)) AS positives"),
            expr("zeroifnull(sum(negatives)) AS negatives"),
            expr("sum(wins + double(positives) * zeroifnull(beaten)) AS wins"),
            *(F.sum(column).alias(column) for column in sum_columns),
        )
    )


def pair_fraction(pair_count: str) -> Column:
    """Return ``pair_count`` as a fraction of all (default, non-default) pairs, or null if a class is absent."""
    return expr(f"try_divide({pair_count}, double(positives) * negatives)")


def _num_range_partitions(spark: SparkSession, scores: int) -> int:
    """Return enough range partitions to use the available cores and keep each sort small."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, scores // MIN_SCORES_PER_RANGE
    )
    return max(2, parallelism, math.ceil(scores / MAX_SCORES_PER_RANGE))


def roc_auc(
    df: DataFrame, score: str, group_by: Sequence[str] = (), size: int | None = None
) -> DataFrame:
    """Compute the class counts, exact ROC ``auc`` (ties count as 0.5) and ``mean_score`` per group.

    Tied scores are aggregated before the first shuffle and each group is range-partitioned by score,
    so neither a large group nor a common score causes skew. Each sorted partition is reduced
    locally, and only its totals are shuffled.

    Spark samples on the order of a hundred scores per partition to choose the range boundaries, and
    defaults to one range per shuffle partition. Frequent callers should pass ``size``, the number of
    scores, to create only as many partitions as needed.
    """
    ship_package(df.sparkSession)
    partition_args = (
        [] if size is None else [_num_range_partitions(df.sparkSession, size)]
    )
    sorted_df = (
        count_classes(df, [*group_by, score])
        .repartitionByRange(*partition_args, *group_by, score)
        .sortWithinPartitions(*group_by, score)
    )
    runs_df = sorted_df.selectExpr(
        *group_by,
        "monotonically_increasing_id() AS place",
        "positives",
        "negatives",
        "positives * 0.5D * negatives AS wins",
        f"double(zeroifnull({score})) * (positives + negatives) AS mass",
    )
    return merge_score_runs(
        runs_df.mapInArrow(partial(join_runs, group_by), runs_df.schema),
        group_by,
        "place",
        "mass",
    ).select(
        *group_by,
        "positives",
        "negatives",
        pair_fraction("wins").alias("auc"),
        expr("try_divide(mass, positives + negatives) AS mean_score"),
    )


def compute_auc_per_element(
    df: DataFrame, scores: Column, name: str, size: int | None = None
) -> DataFrame:
    """Compute the exact AUC for each element of a score array, with its zero-based index in column ``name``."""
    return roc_auc(
        df.select(LABEL, posexplode(scores).alias(name, "score")), "score", [name], size
    )


def compute_rounded_auc(df: DataFrame, score: str) -> float | None:
    """Return the overall AUC, rounded to four decimal places for reporting."""
    return roc_auc(df, score).select(F.round("auc", 4)).first()[0]


def cumulative_class_counts(
    df: DataFrame, score: str, group_by: Sequence[str]
) -> DataFrame:
    """Compute each class's count and share at or below every distinct score, per group."""
    counts_df = count_classes(df, [*group_by, score])
    return with_running_totals(
        counts_df, group_by, score, ["positives", "negatives"]
    ).selectExpr(
        "*",
        "try_divide(running_positives, total_positives) AS positive_share",
        "try_divide(running_negatives, total_negatives) AS negative_share",
    )


def compute_model_metrics(
    scored_df: DataFrame, probability: str, group_by: Sequence[str]
) -> DataFrame:
    """Compute discrimination (AUC, Gini, KS) and calibration (Brier score, log loss) metrics per group."""
    p = col(probability)
    positives = col("positives")
    negatives = col("negatives")
    clipped = least(greatest(p, lit(PROBABILITY_CLIP)), lit(1 - PROBABILITY_CLIP))
    row_count = F.sum(positives + negatives)
    totals_df = (
        cumulative_class_counts(scored_df, probability, group_by)
        .groupBy(*group_by)
        .agg(
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
            F.sum(positives * (col("running_negatives") - negatives / 2)).alias("wins"),
            F.max(F.abs(col("positive_share") - col("negative_share"))).alias("ks"),
            (F.sum(positives * (1 - p) ** 2 + negatives * p**2) / row_count).alias(
                "brier"
            ),
            (
                -F.sum(positives * ln(clipped) + negatives * ln(1 - clipped))
                / row_count
            ).alias("log_loss"),
        )
    )
    return totals_df.withColumn("auc", pair_fraction("wins")).selectExpr(
        *group_by,
        "positives + negatives AS applicants",
        "positives AS defaults",
        "auc",
        "2 * auc - 1 AS gini",
        "ks",
        "brier",
        "log_loss",
    )


def approx_auc_with_bounds(
    scored_df: DataFrame, score: str, num_buckets: int = 1024
) -> DataFrame:
    """Estimate the AUC with guaranteed bounds, using two map-side passes and no sort of the scores.

    Only pairs within the same bucket have an unknown order. Buckets are split at quantiles of the
    defaults' scores, and each quantile value gets its own bucket of exact ties, so the bounds are
    about 1 / ``num_buckets`` apart even when scores are skewed or repeated.
    """
    percentiles = constant(
        [i / num_buckets for i in range(num_buckets + 1)], "array<double>"
    )
    quantiles = percentile_approx(score, percentiles, 10 * num_buckets)
    edges = set(scored_df.filter(col(LABEL) == 1).agg(quantiles).first()[0] or [0.0])
    splits = sorted(
        {-math.inf, math.inf, *edges, *(math.nextafter(e, math.inf) for e in edges)}
    )
    bucketed_df = Bucketizer(splits=splits, inputCol=score, outputCol="band").transform(
        scored_df
    )

    is_edge = constant([split in edges for split in splits], "array<boolean>")
    runs_df = count_classes(bucketed_df, ["band"]).select(
        "*",
        explode(array(lit(0.0), lit(1.0))).alias("undecided_wins"),
        get(is_edge, col("band").cast("int")).alias("is_tie"),
    )
    runs_df = runs_df.selectExpr(
        "*", "if(is_tie, 0.5D, undecided_wins) * positives * negatives AS wins"
    )
    auc_bound = pair_fraction("wins")
    return merge_score_runs(runs_df, ["undecided_wins"], "band").agg(
        zeroifnull(F.max("positives")).alias("positives"),
        zeroifnull(F.max("negatives")).alias("negatives"),
        avg(auc_bound).alias("auc"),
        F.min(auc_bound).alias("auc_low"),
        F.max(auc_bound).alias("auc_high"),
    )


def population_stability_index(counts: Column, expected_shares: Column) -> Column:
    """Compute the PSI from an array of bin counts. Shares are floored at ``MIN_PSI_SHARE`` to handle empty bins."""
    total = aggregate(counts, lit(0.0), lambda acc, count: acc + count)

    def compute_term(count: Column, expected_share: Column) -> Column:
        actual = greatest(count / total, lit(MIN_PSI_SHARE))
        expected = greatest(expected_share, lit(MIN_PSI_SHARE))
        return (actual - expected) * ln(actual / expected)

    terms = zip_with(counts, expected_shares, compute_term)
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


class EarlyStoppingResult(NamedTuple):
    best_round: int
    stop_round: int
    best_auc: float | None


def evaluate_early_stopping(
    auc_history: Sequence[float | None], patience: int = EARLY_STOPPING_ROUNDS
) -> EarlyStoppingResult:
    """Find the best round, stopping after ``patience`` rounds without a strict AUC improvement or at the last round."""
    best_round = 0
    for round_index, auc in enumerate(auc_history):
        if auc is not None and auc > auc_history[best_round]:
            best_round = round_index
        if round_index - best_round >= patience:
            return EarlyStoppingResult(best_round, round_index, auc_history[best_round])
    return EarlyStoppingResult(
        best_round, len(auc_history) - 1, auc_history[best_round]
    )
