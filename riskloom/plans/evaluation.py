"""Jobs that evaluate and explain the deployed models on the labelled portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from riskloom.functions.numeric import is_finite
from riskloom.models import training, trees
from riskloom.models.linear import PROBABILITY_COLUMN
from riskloom.models.partial_dependence import partial_dependence
from riskloom.models.shapley import shapley_values
from riskloom.operators import metrics
from riskloom.operators.bootstrap import bootstrap_auc
from riskloom.operators.frames import create_small_df, unpivot_columns
from riskloom.operators.joins import salted_lookup_join
from riskloom.operators.ordering import with_row_index
from riskloom.operators.serving import with_tree_scores
from riskloom.plans.features import build_portfolio_features
from riskloom.plans.scoring import load_scored_portfolio
from riskloom.schemas import APPLICATIONS, KEY, LABEL
from riskloom.sources.artifacts import read_trees
from riskloom.sources.tables import read_table
from riskloom.storage import checkpoint

__all__ = [
    "roc_auc",
    "roc_curve",
    "validation_curve",
    "compare_models",
    "auc_bootstrap_interval",
    "model_auc_difference",
    "approx_model_auc",
    "segment_performance",
    "permutation_importance",
    "tree_shapley_values",
    "tree_partial_dependence",
]

EXTERNAL_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")
SEGMENT_COLUMNS = (
    "name_contract_type",
    "code_gender",
    "name_income_type",
    "organization_type",
)


def _load_external_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    unpivoted_df = unpivot_columns(
        read_table(spark, data_dir, APPLICATIONS), [LABEL], EXTERNAL_SCORES, "double"
    )
    return unpivoted_df.filter(is_finite(col("value"))).withColumnRenamed(
        "feature", "score_name"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each external score. A low external score means high risk."""
    risk_scores = _load_external_scores(spark, data_dir).withColumn(
        "risk", -col("value")
    )
    score_names = create_small_df(
        spark, [(name.upper(),) for name in EXTERNAL_SCORES], "score_name string"
    )
    auc_df = score_names.join(
        metrics.roc_auc(risk_scores, "risk", ["score_name"]), "score_name", "left"
    )
    return auc_df.fillna(0, ["positives", "negatives"]).drop("mean_score")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each external score's ROC and precision curves, flagging applicants at or below each threshold."""
    return metrics.cumulative_class_counts(
        _load_external_scores(spark, data_dir), "value", ["score_name"]
    ).selectExpr(
        "score_name",
        "value AS threshold",
        "running_positives AS true_positives",
        "running_negatives AS false_positives",
        "positive_share AS true_positive_rate",
        "negative_share AS false_positive_rate",
        "running_positives / (running_positives + running_negatives) AS flagged_default_rate",
    )


def validation_curve(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the saved ensemble's exact AUC after each boosting round."""
    ensemble = read_trees(spark, model_dir or data_dir)
    curve = training.validation_curve(
        build_portfolio_features(spark, data_dir), ensemble
    )
    reported_rounds = [
        *range(0, len(ensemble), metrics.REPORT_INTERVAL),
        len(ensemble) - 1,
    ]
    return curve.withColumn("is_reported", col("round_no").isin(reported_rounds))


def score_with_both_models(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the portfolio with the ``linear`` and ``trees`` probabilities and the tree ``margin``."""
    linear_df = load_scored_portfolio(spark, data_dir, model_dir).withColumnRenamed(
        PROBABILITY_COLUMN, "linear"
    )
    return with_tree_scores(
        linear_df, read_trees(spark, model_dir or data_dir)
    ).withColumnRenamed(PROBABILITY_COLUMN, "trees")


def _unpivot_model_scores(scored_df: DataFrame) -> DataFrame:
    stack_expr = f"stack(2, 'linear', linear, 'trees', trees) AS (model_name, {PROBABILITY_COLUMN})"
    return scored_df.selectExpr(KEY, LABEL, stack_expr)


def compare_models(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare the logistic and the tree model by AUC, Gini, KS, Brier score and log loss."""
    scored_df = _unpivot_model_scores(
        score_with_both_models(spark, data_dir, model_dir)
    )
    return metrics.compute_model_metrics(scored_df, PROBABILITY_COLUMN, ["model_name"])


def auc_bootstrap_interval(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute a bootstrap confidence interval for each model's AUC, to distinguish real differences from noise."""
    scored_df = checkpoint(
        _unpivot_model_scores(score_with_both_models(spark, data_dir, model_dir))
    )
    return bootstrap_auc(scored_df, PROBABILITY_COLUMN)


def model_auc_difference(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Test whether the tree model's AUC differs from the logistic model's on the same applicants.

    The models' errors are correlated, so separate confidence intervals can hide real differences. This
    is the paired test of DeLong, DeLong and Clarke-Pearson (1988). It uses each applicant's placement
    value: the fraction of the opposite class that a model ranks correctly relative to that applicant.
    """
    scored_df = checkpoint(
        _unpivot_model_scores(score_with_both_models(spark, data_dir, model_dir))
    )
    join_keys = ["model_name", PROBABILITY_COLUMN]
    placements = metrics.cumulative_class_counts(
        scored_df, PROBABILITY_COLUMN, ["model_name"]
    ).selectExpr(
        *join_keys,
        "try_divide(running_negatives - negatives / 2, total_negatives) AS as_default",
        "1 - try_divide(running_positives - positives / 2, total_positives) AS as_other",
    )
    paired_df = (
        salted_lookup_join(scored_df, placements, join_keys, spread_by=KEY)
        .groupBy(KEY, LABEL)
        .agg(
            *(
                expr(
                    f"max(if({LABEL} = 1, as_default, as_other)) FILTER (WHERE model_name = '{name}') AS {name}"
                )
                for name in ("linear", "trees")
            )
        )
    )
    variance_exprs = (
        f"try_divide(var_samp(trees - linear) FILTER (WHERE {LABEL} = {label}), count_if({LABEL} = {label}))"
        for label in (0, 1)
    )
    return paired_df.selectExpr(
        "avg(linear) AS linear_auc",
        "avg(trees) AS trees_auc",
        f"sqrt({' + '.join(variance_exprs)}) AS std_error",
    ).selectExpr("*", "try_divide(trees_auc - linear_auc, std_error) AS z_score")


def approx_model_auc(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Approximate the logistic model's AUC with tight bounds, without sorting the portfolio."""
    scored_df = checkpoint(
        load_scored_portfolio(spark, data_dir, model_dir).select(
            LABEL, PROBABILITY_COLUMN
        )
    )
    return metrics.approx_auc_with_bounds(scored_df, PROBABILITY_COLUMN)


def segment_performance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report the logistic model's AUC and calibration by contract type, gender, income type and organization type."""
    unpivoted_df = unpivot_columns(
        load_scored_portfolio(spark, data_dir, model_dir),
        [LABEL, PROBABILITY_COLUMN],
        SEGMENT_COLUMNS,
        "string",
    )
    return metrics.roc_auc(
        unpivoted_df, PROBABILITY_COLUMN, ["feature", "value"]
    ).selectExpr(
        "feature AS segment_column",
        "value AS segment_value",
        "positives + negatives AS applicants",
        "positives AS defaults",
        "mean_score AS mean_probability",
        "auc",
    )


def permutation_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure the drop in the tree model's AUC when each feature is permuted across applicants.

    The permutation is a cyclic shift by half the row count in id order, so a single self-join
    pairs the rows for all features.
    """
    ensemble = read_trees(spark, model_dir or data_dir)
    features = build_portfolio_features(spark, data_dir)
    inputs_df = checkpoint(
        features.select(
            KEY, LABEL, trees.build_input_struct(features, ensemble).alias("own")
        )
    )
    indexed_df, row_count = with_row_index(inputs_df, [KEY], "place")
    shifted_df = indexed_df.selectExpr(
        f"pmod(place - {row_count // 2}, {max(row_count, 1)}) AS place", "own AS other"
    )
    margins = trees.predict_swapped_margins(spark, ensemble, col("own"), col("other"))
    auc_df = metrics.compute_auc_per_element(
        indexed_df.join(shifted_df, "place"), margins, "variant"
    )
    auc_by_variant = dict(auc_df.select("variant", "auc").collect())
    variants = enumerate(trees.get_split_features(ensemble), start=1)
    report_rows = [
        (feature, auc_by_variant.get(0), auc_by_variant.get(variant))
        for variant, feature in variants
    ]
    return create_small_df(
        spark, report_rows, "feature string, base_auc double, permuted_auc double"
    )


def tree_shapley_values(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Decompose each applicant's tree margin into exact per-feature Shapley values."""
    return shapley_values(
        build_portfolio_features(spark, data_dir),
        read_trees(spark, model_dir or data_dir),
    )


def tree_partial_dependence(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the partial dependence of the tree margin on each feature over its full range, including missing values."""
    return partial_dependence(
        build_portfolio_features(spark, data_dir),
        read_trees(spark, model_dir or data_dir),
    )
