"""Monitoring aggregations for online scoring. Each accepts a streaming or batch DataFrame of requests.

No watermarks are used, so late requests are always counted in their event-time hour or day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, expr, isnull, lit, struct

from riskloom.functions.calendar import truncate_to_day, truncate_to_hour
from riskloom.models.linear import PROBABILITY_COLUMN, LinearModel
from riskloom.operators.metrics import population_stability_index
from riskloom.operators.serving import deduplicate_requests, with_request_scores
from riskloom.operators.validation import get_valid_requests
from riskloom.schemas import KEY

# Probability thresholds between consecutive risk bands.
BAND_EDGES = (0.01, 0.02, 0.05, 0.1, 0.2, 0.5)
PSI_ALERT_THRESHOLD = 0.25


def latest_scores(requests: DataFrame, model: LinearModel) -> DataFrame:
    """Score each known applicant's latest valid request. ``max`` is unaffected by duplicates and arrival order."""
    valid = get_valid_requests(requests.filter(col(KEY).isNotNull()))
    scored = valid.select(
        KEY, struct("requested_at", "request_id", model.score_request()).alias("one")
    )
    latest = scored.groupBy(KEY).agg(F.max("one").alias("latest"))
    return latest.select(
        KEY, "latest.request_id", "latest.requested_at", f"latest.{PROBABILITY_COLUMN}"
    )


def hourly_traffic(requests: DataFrame, model: LinearModel) -> DataFrame:
    """Return the distinct request count, rejection count, and mean and maximum probability per hour."""
    scored = with_request_scores(requests, model).select(
        "request_id",
        truncate_to_hour(col("requested_at")).alias("hour_start"),
        PROBABILITY_COLUMN,
    )
    return (
        deduplicate_requests(scored)
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("requests"),
            count_if(isnull(PROBABILITY_COLUMN)).alias("rejected"),
            avg(PROBABILITY_COLUMN).alias("mean_probability"),
            F.max(PROBABILITY_COLUMN).alias("max_probability"),
        )
    )


def _risk_band(probability: Column) -> Column:
    return sum((probability >= edge).cast("int") for edge in BAND_EDGES).alias("band")


def _band_counts() -> Column:
    counts = (expr(f"count_if(band = {band})") for band in range(len(BAND_EDGES) + 1))
    return array(*counts).alias("counts")


def band_shares(scored: DataFrame) -> list[float]:
    """Return the fraction of scored rows in each risk band."""
    counts = (
        scored.select(_risk_band(col(PROBABILITY_COLUMN)))
        .agg(_band_counts())
        .first()[0]
    )
    return [count / max(sum(counts), 1) for count in counts]


def daily_drift(
    requests: DataFrame, model: LinearModel, baseline: Sequence[float]
) -> DataFrame:
    """Compute the daily population stability index (PSI) against the ``baseline`` risk band distribution."""
    scored = get_valid_requests(requests).select(
        "request_id", "requested_at", model.score_request()
    )
    banded = scored.select(
        "request_id",
        truncate_to_day(col("requested_at")).alias("request_day"),
        _risk_band(col(PROBABILITY_COLUMN)),
    )
    return (
        deduplicate_requests(banded)
        .groupBy("request_day")
        .agg(F.count("*").alias("scored"), _band_counts())
        .withColumn(
            "psi", population_stability_index(col("counts"), lit(list(baseline)))
        )
        .withColumn("is_alert", col("psi") > PSI_ALERT_THRESHOLD)
        .drop("counts")
    )
