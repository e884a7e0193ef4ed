"""Monitoring jobs that compare live requests with the training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    percentile_approx,
    size,
    struct,
    transform_values,
)

from riskloom.functions import json_fields
from riskloom.functions.calendar import truncate_to_week
from riskloom.functions.constants import constant, lookup_position
from riskloom.functions.numeric import is_finite
from riskloom.models.linear import PROBABILITY_COLUMN
from riskloom.models.logistic import compute_input_statistics
from riskloom.operators.alignment import align_columns
from riskloom.operators.encoding import indicator_name, count_levels
from riskloom.operators.features import get_numeric_features
from riskloom.operators.frames import (
    create_small_df,
    repartition_small_scan,
    get_string_columns,
    unpivot_columns,
)
from riskloom.operators.metrics import population_stability_index
from riskloom.operators.ordering import exact_quantiles
from riskloom.operators.serving import deduplicate_requests
from riskloom.operators.validation import get_valid_requests, with_parsed_fields
from riskloom.plans.features import build_portfolio_features
from riskloom.plans.scoring import request_inputs
from riskloom.schemas import APPLICATIONS, DAYS_EMPLOYED_SENTINEL
from riskloom.session import run_concurrently
from riskloom.sources.artifacts import read_linear_model, read_manifest
from riskloom.sources.requests import read_request_log
from riskloom.sources.tables import read_table

__all__ = [
    "training_serving_skew",
    "request_field_usage",
    "unseen_request_levels",
    "weekly_feature_drift",
    "approx_score_percentiles",
]

FREE_TEXT_COLUMNS = ("officer_note",)
DRIFT_BINS = 10
PERCENTILES = (10, 25, 50, 75, 90, 95, 99)


def training_serving_skew(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report each feature's training-serving skew and the resulting shift in the model's margin."""
    model = read_linear_model(spark, model_dir or data_dir)
    num_features = len(model.features)

    def compute_training_stats():
        features_df = build_portfolio_features(spark, data_dir)
        return compute_input_statistics(
            features_df.select(
                align_columns(features_df, model.features).alias("inputs")
            ),
            num_features,
        )

    def compute_serving_stats():
        return compute_input_statistics(
            request_inputs(spark, data_dir, model.features), num_features
        )

    train_serve_stats = [
        stats or [(None, None, None)] * num_features
        for stats in run_concurrently(
            spark, [compute_training_stats, compute_serving_stats]
        )
    ]
    stats_type = "struct<mean:double,deviation:double,zero_share:double>"
    schema = f"feature string, weight double, scale double, train {stats_type}, serve {stats_type}"
    rows = zip(model.features, model.weights, model.scaler.scales, *train_serve_stats)
    return create_small_df(spark, rows, schema).selectExpr(
        "feature",
        "train.mean AS train_mean",
        "serve.mean AS serve_mean",
        "train.zero_share AS train_zero_share",
        "serve.zero_share AS serve_zero_share",
        "weight * (serve.mean - train.mean) / scale AS margin_shift",
    )


def request_field_usage(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report each request field's counts by JSON type and whether the model uses it."""
    manifest_lookup = dict.fromkeys(read_manifest(spark, model_dir or data_dir), 0)

    def in_manifest(name: Column) -> Column:
        return lookup_position(name, manifest_lookup).isNotNull()

    def classify_field(name: Column, token: Column) -> Column:
        indicator = indicator_name(name, json_fields.to_text(token))
        is_hit = json_fields.is_string(token) & in_manifest(indicator)
        return struct(
            json_fields.get_token_kind(token).alias("kind"), is_hit.alias("is_hit")
        )

    requests_df = with_parsed_fields(read_request_log(spark, data_dir))
    usage_df = requests_df.select(
        "request_id", transform_values("fields", classify_field).alias("uses")
    )
    return (
        deduplicate_requests(usage_df)
        .selectExpr("explode(uses) AS (field_name, use)")
        .select("field_name", "use.*")
        .groupBy("field_name")
        .agg(
            count("*").alias("requests"),
            *(
                count_if(col("kind") == kind).alias(f"as_{kind}")
                for kind in json_fields.KINDS
            ),
            in_manifest(col("field_name")).alias("in_manifest"),
            count_if("is_hit").alias("indicator_hits"),
        )
    )


def _load_request_values(
    spark: SparkSession, data_dir: str, map_column: str, features: list[str]
) -> DataFrame:
    """Explode ``map_column`` of the valid, deduplicated requests into ``feature`` and ``value`` rows."""
    selected_entries = map_entries(
        map_filter(map_column, lambda name, _: name.isin(features))
    ).alias("chosen")
    valid_df = get_valid_requests(read_request_log(spark, data_dir))
    deduplicated_df = deduplicate_requests(
        valid_df.select("request_id", "requested_at", selected_entries)
    )
    return deduplicated_df.select(
        "requested_at", inline("chosen").alias("feature", "value")
    )


def unseen_request_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categorical levels in requests that are absent from training, with first and last seen times."""
    applications_df = read_table(spark, data_dir, APPLICATIONS)
    categorical_columns = [
        column
        for column in get_string_columns(applications_df)
        if column not in FREE_TEXT_COLUMNS
    ]
    request_values_df = _load_request_values(
        spark, data_dir, "texts", [column.upper() for column in categorical_columns]
    )
    levels_df = request_values_df.groupBy("feature", "value").agg(
        count("*").alias("requests"),
        F.min("requested_at").alias("first_seen"),
        F.max("requested_at").alias("last_seen"),
    )
    unseen_df = levels_df.join(
        count_levels(applications_df, categorical_columns),
        ["feature", "value"],
        "left_anti",
    )
    return unseen_df.withColumnRenamed("value", "level_value")


def weekly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric field's weekly population stability index (PSI) against its training deciles."""
    value = col("value")
    is_sentinel = (col("feature") == "DAYS_EMPLOYED") & (
        value == DAYS_EMPLOYED_SENTINEL
    )
    is_valid = is_finite(value) & ~is_sentinel

    applications_df = read_table(spark, data_dir, APPLICATIONS)
    numeric_columns = get_numeric_features(applications_df)
    training_values_df = unpivot_columns(
        repartition_small_scan(applications_df.select(*numeric_columns)),
        [],
        numeric_columns,
        "double",
    ).filter(is_valid)
    bin_edges: dict[str, list[float]] = {}
    cumulative_shares: dict[str, list[float]] = {}
    for quantile in sorted(
        exact_quantiles(training_values_df, ["feature"], DRIFT_BINS).collect(),
        key=lambda row: row.value,
    ):
        bin_edges.setdefault(quantile.feature, []).append(quantile.value)
        cumulative_shares.setdefault(quantile.feature, []).append(
            quantile.running_rows / quantile.total_rows
        )
    expected_shares = [
        [high - low for low, high in zip([0.0, *cdf], [*cdf, 1.0])]
        for cdf in cumulative_shares.values()
    ]

    def lookup_by_feature(feature_arrays: list[list[float]]) -> Column:
        feature_index = lookup_position(
            col("feature"), {name: i for i, name in enumerate(bin_edges)}
        )
        return get(constant(feature_arrays, "array<array<double>>"), feature_index)

    bin_index = size(
        F.filter(lookup_by_feature(list(bin_edges.values())), lambda edge: edge < value)
    )
    request_values_df = _load_request_values(
        spark, data_dir, "numbers", list(bin_edges)
    ).filter(is_valid)
    bin_counts = array(*(expr(f"count_if(bin_no = {i})") for i in range(DRIFT_BINS)))
    return (
        request_values_df.select(
            truncate_to_week(col("requested_at")).alias("week_start"),
            "feature",
            bin_index.alias("bin_no"),
        )
        .groupBy("week_start", "feature")
        .agg(count("*").alias("request_values"), bin_counts.alias("counts"))
        .withColumn(
            "psi",
            population_stability_index(
                col("counts"), lookup_by_feature(expected_shares)
            ),
        )
        .drop("counts")
    )


def approx_score_percentiles(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute approximate weekly score percentiles, for choosing a cut-off that meets a target approval rate."""
    model = read_linear_model(spark, model_dir or data_dir)
    scored_df = get_valid_requests(read_request_log(spark, data_dir)).select(
        "request_id",
        truncate_to_week(col("requested_at")).alias("week_start"),
        model.score_request(),
    )
    approx_percentiles = percentile_approx(
        PROBABILITY_COLUMN, [percentile / 100 for percentile in PERCENTILES], 10_000
    )
    score_by_percentile = map_from_arrays(lit(list(PERCENTILES)), approx_percentiles)
    return (
        deduplicate_requests(scored_df)
        .groupBy("week_start")
        .agg(
            count("*").alias("scored"),
            explode(score_by_percentile).alias("percentile_no", "probability"),
        )
        .select("week_start", "percentile_no", "scored", "probability")
    )
