"""Jobs that score requests and the existing portfolio with the deployed models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    get,
    inline,
    lit,
    posexplode,
    replace,
    row_number,
    substring_index,
    url_decode,
    when,
)

from riskloom.functions.calendar import truncate_to_day
from riskloom.functions.constants import constant
from riskloom.models.linear import PROBABILITY_COLUMN
from riskloom.operators import validation
from riskloom.operators.alignment import align_fields
from riskloom.operators.enrichment import enrich_requests
from riskloom.operators.serving import (
    validate_and_deduplicate,
    deduplicate_requests,
    with_request_scores,
    with_tree_scores,
    write_scores_and_quarantine,
)
from riskloom.operators.summaries import history_statistics
from riskloom.plans.features import build_portfolio_features
from riskloom.schemas import KEY, REQUESTS
from riskloom.sources.artifacts import (
    read_linear_model,
    read_manifest,
    read_scaler,
    read_trees,
)
from riskloom.sources.requests import (
    SOURCE_FILE,
    read_request_log,
    read_requests,
    lineage_columns,
    write_json_lines,
)
from riskloom.sources.tables import read_history_tables, table_path, write_table
from riskloom.sources.text_lines import read_lines, with_line_numbers
from riskloom.storage import resolve_output_dir, checkpoint_as_parquet

__all__ = [
    "score_requests_batch",
    "validate_requests",
    "align_request_features",
    "scale_request_features",
    "request_reason_codes",
    "score_requests_with_history",
    "daily_review_queue",
    "score_portfolio",
    "predict_saved_trees",
]

REASONS_PER_REQUEST = 3
REVIEWS_PER_QUEUE = 20


def score_requests(
    spark: SparkSession,
    requests_path: str,
    model_dir: str,
    output_dir: str,
    request_format: str = "parquet",
) -> DataFrame:
    """Validate and score every request; write ``scores`` and ``quarantine`` as JSON Lines.

    The model is loaded and validated before any request is read. Requests are not deduplicated.
    """
    model = read_linear_model(spark, model_dir)
    scored = with_request_scores(
        read_requests(spark, requests_path, request_format), model
    )
    return write_scores_and_quarantine(
        scored,
        lambda valid_df: valid_df.select(
            *lineage_columns(valid_df), PROBABILITY_COLUMN
        ),
        output_dir,
    )


def score_request_files(
    spark: SparkSession,
    requests_dir: str,
    model_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Return a score or validation errors for every line of the JSON Lines files, including empty lines.

    Each result has its source file, 1-based line number and applicant ID, if provided. Writes ``answers``
    and a ``quarantine`` of invalid lines with their raw text to ``output_dir``. A rerun overwrites both.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    model = read_linear_model(spark, model_dir)
    parsed = validation.with_parsed_fields(
        read_lines(spark, requests_dir).withColumnRenamed("line", "body")
    )
    validated = validation.validate_fields(
        parsed.withColumn(KEY, validation.extract_applicant_id())
    )
    scored = validated.withColumn(
        PROBABILITY_COLUMN, when(validation.is_valid(), model.score_request())
    )
    checkpointed = checkpoint_as_parquet(
        validation.drop_valid_bodies(scored).drop("numbers", "texts")
    )
    # The path is a URI, where "+" is literal. Escape it so url_decode does not turn it into a space.
    file_name = url_decode(
        replace(substring_index("file", "/", -1), lit("+"), lit("%2B"))
    )
    results = with_line_numbers(checkpointed).withColumn(SOURCE_FILE, file_name)
    common_columns = (SOURCE_FILE, "line_no", KEY, "errors")
    write_json_lines(
        results.filter(~validation.is_valid()).select(*common_columns, "body"),
        f"{output_dir}/quarantine",
    )
    return write_json_lines(
        results.select(*common_columns, PROBABILITY_COLUMN), f"{output_dir}/answers"
    )


def score_requests_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the whole request log with the deployed logistic model."""
    log_path = table_path(data_dir, REQUESTS)
    return score_requests(
        spark, log_path, model_dir or data_dir, resolve_output_dir(spark, output_dir)
    )


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split requests into typed valid records and quarantined records, and return each request's errors.

    Both are written in one pass, as the ``status=valid`` and ``status=quarantined`` partitions of ``requests``.
    """
    validated = validation.check_requests(
        deduplicate_requests(read_request_log(spark, data_dir))
    )
    status = when(validation.is_valid(), "valid").otherwise("quarantined")
    typed_requests = validation.to_typed_requests(validated).withColumn(
        "status", status
    )
    saved_requests = write_table(
        typed_requests,
        resolve_output_dir(spark, output_dir),
        "requests",
        partition_by="status",
    )
    return saved_requests.select(
        "request_id", validation.is_valid().alias("is_valid"), "errors"
    )


def request_inputs(
    spark: SparkSession, data_dir: str, features: list[str]
) -> DataFrame:
    """Return the ``request_id`` and sparse model ``inputs`` of each distinct valid request."""
    valid_df = validation.get_valid_requests(read_request_log(spark, data_dir))
    return deduplicate_requests(
        valid_df.select("request_id", align_fields(features).alias("inputs"))
    )


def align_request_features(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return one row per request and populated model feature, with the feature's ordinal and value."""
    features = read_manifest(spark, model_dir or data_dir)
    entries = request_inputs(spark, data_dir, features).select(
        "request_id", inline("inputs")
    )
    return entries.select(
        "request_id",
        expr("slot + 1L AS ordinal"),
        get(constant(features, "array<string>"), "slot").alias("feature"),
        "x",
    )


def scale_request_features(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each request's scaled single-precision feature vector, exactly as the model receives it."""
    scaler = read_scaler(spark, model_dir or data_dir)
    aligned = request_inputs(spark, data_dir, scaler.features)
    return aligned.select(
        "request_id", scaler.scale_all(col("inputs")).alias("features")
    )


def request_reason_codes(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the three features that increase each request's risk most, as adverse action reason codes."""
    model = read_linear_model(spark, model_dir or data_dir)
    reasons = model.top_reasons(col("inputs"), REASONS_PER_REQUEST)
    ranked = request_inputs(spark, data_dir, model.features).select(
        "request_id", posexplode(reasons)
    )
    return ranked.selectExpr("request_id", "pos + 1 AS reason_rank", "col.*")


def score_requests_with_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each request twice: from its body alone, and enriched with applicant history and ratio features."""
    model = read_linear_model(spark, model_dir or data_dir)
    history = history_statistics(read_history_tables(spark, data_dir))

    def score_baseline_and_enriched(valid_df: DataFrame) -> DataFrame:
        baseline_df = valid_df.withColumn("plain_probability", model.score_request())
        enriched_probability = model.score_request("enriched_numbers", "enriched_texts")
        enriched_df = enrich_requests(baseline_df, history)
        return enriched_df.select(
            "request_id", "has_history", "plain_probability", enriched_probability
        )

    validated = validate_and_deduplicate(
        read_request_log(spark, data_dir), model.features
    )
    return write_scores_and_quarantine(
        validated, score_baseline_and_enriched, resolve_output_dir(spark, output_dir)
    )


def daily_review_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Queue the 20 highest-risk requests per day and contract type for manual review.

    Spark applies the window group limit within each task before the shuffle, so a dominant
    contract type does not skew the ranking stage.
    """
    model = read_linear_model(spark, model_dir or data_dir)
    scored = validation.get_valid_requests(read_request_log(spark, data_dir)).select(
        truncate_to_day(col("requested_at")).alias("request_day"),
        validation.text_field("NAME_CONTRACT_TYPE").alias("contract_type"),
        "request_id",
        model.score_request(),
    )
    risk_window = Window.partitionBy("request_day", "contract_type").orderBy(
        desc(PROBABILITY_COLUMN), "request_id"
    )
    queue = (
        deduplicate_requests(scored)
        .withColumn("queue_rank", row_number().over(risk_window))
        .filter(col("queue_rank") <= REVIEWS_PER_QUEUE)
        .select(
            "request_day",
            "contract_type",
            "queue_rank",
            "request_id",
            PROBABILITY_COLUMN,
        )
    )
    return write_table(
        queue,
        resolve_output_dir(spark, output_dir),
        "review_queue",
        partition_by="request_day",
    )


def load_scored_portfolio(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the portfolio features with the deployed logistic model's default probability."""
    model = read_linear_model(spark, model_dir or data_dir)
    features = build_portfolio_features(spark, data_dir)
    return features.select("*", model.score_rows(features))


def score_portfolio(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every applicant in the portfolio with the logistic model, using their full history."""
    scores = load_scored_portfolio(spark, data_dir, model_dir).select(
        KEY, PROBABILITY_COLUMN
    )
    return write_table(
        scores, resolve_output_dir(spark, output_dir), "portfolio_scores"
    )


def predict_saved_trees(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every applicant in the portfolio with the saved tree ensemble."""
    scored = with_tree_scores(
        build_portfolio_features(spark, data_dir),
        read_trees(spark, model_dir or data_dir),
    )
    return scored.select(KEY, "margin", PROBABILITY_COLUMN)
