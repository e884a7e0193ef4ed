"""Jobs that train the logistic model and refit or calibrate saved models on the current portfolio."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom import storage
from riskloom.functions.numeric import sigmoid
from riskloom.models import calibration, logistic, training
from riskloom.models.leaf_refresh import refresh_leaves
from riskloom.models.linear import PROBABILITY_COLUMN
from riskloom.models.trees import LEAF, get_split_features
from riskloom.operators.alignment import align_columns
from riskloom.operators.frames import create_small_df
from riskloom.operators.metrics import evaluate_early_stopping, compute_rounded_auc
from riskloom.operators.sampling import with_holdout
from riskloom.operators.serving import with_tree_scores
from riskloom.plans.features import build_portfolio_features
from riskloom.plans.tree_training import training_rows
from riskloom.schemas import KEY, LABEL
from riskloom.sources import artifacts
from riskloom.sources.tables import write_table

__all__ = [
    "train_scoring_artifacts",
    "fit_scaler",
    "refit_logistic_weights",
    "calibrate_trees_sigmoid",
    "calibrate_trees_isotonic",
    "refresh_tree_leaves",
    "early_stopped_predictions",
]

log = logging.getLogger(__name__)


def train_scoring_artifacts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the logistic model's manifest, scaler and weights, and evaluate it on a holdout set."""
    output_dir = storage.resolve_output_dir(spark, output_dir)
    split_df, _ = with_holdout(
        training_rows(spark, data_dir, f"{output_dir}/quarantine")
    )
    train_df = split_df.filter("NOT is_test")
    manifest = logistic.fit_manifest(train_df)
    fitted = logistic.fit_linear_model(
        logistic.build_labelled_inputs(train_df, manifest), manifest
    )
    if fitted is None:
        raise ValueError("training needs both defaults and non-defaults")
    model, fit_result = fitted
    artifacts.write_linear_model(spark, model, output_dir)

    probability = artifacts.read_linear_model(spark, output_dir).score_rows(split_df)
    scored = split_df.filter("is_test").select(KEY, LABEL, probability)
    holdout = write_table(scored, output_dir, "holdout_predictions")
    _write_report(
        spark,
        output_dir,
        fit_result,
        holdout_auc=compute_rounded_auc(holdout, PROBABILITY_COLUMN),
    )
    return holdout


def _write_report(
    spark: SparkSession,
    output_dir: str,
    fit_result: logistic.FitResult,
    **extra_metrics,
) -> None:
    report = {
        "iterations": fit_result.iterations,
        "converged": fit_result.converged,
        **extra_metrics,
    }
    log.log(
        logging.INFO if fit_result.converged else logging.WARNING,
        "logistic fit: %s",
        report,
    )
    storage.write_json(spark, f"{output_dir}/report.json", report)


def fit_scaler(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Refit and save the center and scale of each feature in the model's manifest."""
    manifest = artifacts.read_manifest(spark, model_dir or data_dir)
    features = build_portfolio_features(spark, data_dir)
    scaler = logistic.fit_scaler(
        features.select(align_columns(features, manifest).alias("inputs")), manifest
    )
    artifacts.write_scaler(spark, scaler, storage.resolve_output_dir(spark, output_dir))
    rows = zip(manifest, range(1, len(manifest) + 1), scaler.centers, scaler.scales)
    return create_small_df(
        spark, rows, "feature string, ordinal bigint, center double, scale double"
    )


def refit_logistic_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Refit the deployed logistic model to convergence, keeping its manifest, and score the portfolio.

    If either class is absent, no model is fitted or saved and every score is null.
    """
    output_dir = storage.resolve_output_dir(spark, output_dir)
    manifest = artifacts.read_manifest(spark, model_dir or data_dir)
    labelled_df = logistic.build_labelled_inputs(
        build_portfolio_features(spark, data_dir), manifest
    )
    fitted = logistic.fit_linear_model(labelled_df, manifest)
    if fitted is None:
        return labelled_df.selectExpr(KEY, f"double(NULL) AS {PROBABILITY_COLUMN}")
    model, fit_result = fitted
    artifacts.write_linear_model(spark, model, output_dir)
    _write_report(spark, output_dir, fit_result)
    return labelled_df.select(
        KEY, sigmoid(model.margin(col("inputs"))).alias(PROBABILITY_COLUMN)
    )


def _compute_portfolio_margins(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    scored = with_tree_scores(
        build_portfolio_features(spark, data_dir),
        artifacts.read_trees(spark, model_dir or data_dir),
    )
    return storage.checkpoint(scored.select(KEY, LABEL, "margin"))


def calibrate_trees_sigmoid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Calibrate the tree scores with Platt scaling to correct the upward bias from class weighting."""
    margins = _compute_portfolio_margins(spark, data_dir, model_dir)
    fit_result = calibration.fit_sigmoid(margins)
    slope, offset = (
        (fit_result.weights[0], fit_result.intercept) if fit_result else (None, None)
    )
    output_dir = storage.resolve_output_dir(spark, output_dir)
    storage.write_json(
        spark,
        f"{output_dir}/sigmoid_calibration.json",
        {"slope": slope, "offset": offset},
    )
    if fit_result:
        _write_report(spark, output_dir, fit_result)
    margin = col("margin")
    return margins.select(
        KEY,
        sigmoid(margin).alias("raw_probability"),
        sigmoid(margin * slope + offset).alias("calibrated_probability"),
    )


def calibrate_trees_isotonic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Calibrate the tree margins to observed default rates with isotonic regression, and save the mapping."""
    margins = _compute_portfolio_margins(spark, data_dir, model_dir)
    steps = calibration.fit_isotonic(margins)
    rows = ((step.positives / step.rows, step.lowest, step.highest) for step in steps)
    calibration_df = create_small_df(
        spark,
        rows,
        "calibrated_probability double, lowest_margin double, highest_margin double",
    )
    write_table(
        calibration_df,
        storage.resolve_output_dir(spark, output_dir),
        "isotonic_calibration",
    )
    return calibration.apply_isotonic_steps(
        margins, steps, "calibrated_probability"
    ).drop(LABEL)


def refresh_tree_leaves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Refit the saved ensemble's leaf values on the current portfolio, leaving the splits unchanged."""
    saved_ensemble = artifacts.read_trees(spark, model_dir or data_dir)
    ensemble, counts = refresh_leaves(
        build_portfolio_features(spark, data_dir), saved_ensemble
    )
    artifacts.write_trees(
        spark, ensemble, storage.resolve_output_dir(spark, output_dir)
    )
    leaves = [
        (tree_no, node.node_no, int(count), node.leaf_value)
        for tree_no, tree in enumerate(ensemble)
        for node, count in zip(tree.nodes, counts[tree_no])
        if node.left_no == LEAF
    ]
    return create_small_df(
        spark,
        leaves,
        "tree_no bigint, node_no bigint, applicants bigint, leaf_value double",
    )


def early_stopped_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Truncate the saved ensemble by early stopping on AUC, save it and score the portfolio."""
    ensemble = artifacts.read_trees(spark, model_dir or data_dir)
    features = build_portfolio_features(spark, data_dir)
    split_features = set(get_split_features(ensemble))
    input_df = storage.checkpoint(
        features.select(
            KEY,
            LABEL,
            *(
                column
                for column in features.columns
                if column.upper() in split_features
            ),
        )
    )
    auc_by_round = dict(training.validation_curve(input_df, ensemble).collect())
    early_stopping = evaluate_early_stopping(
        [auc_by_round.get(round_no) for round_no in range(len(ensemble))]
    )
    truncated_ensemble = ensemble[: early_stopping.best_round + 1]
    artifacts.write_trees(
        spark, truncated_ensemble, storage.resolve_output_dir(spark, output_dir)
    )
    return with_tree_scores(input_df, truncated_ensemble).select(
        KEY,
        PROBABILITY_COLUMN,
        lit(early_stopping.best_round).cast("bigint").alias("best_round"),
        lit(early_stopping.stop_round).cast("bigint").alias("stop_round"),
        lit(early_stopping.best_auc).cast("double").alias("best_auc"),
    )
