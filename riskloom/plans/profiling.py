"""Jobs that profile the input tables and candidate features before training."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from riskloom.functions import sql_text
from riskloom.functions.numeric import finite_or_null, is_finite, to_float32
from riskloom.operators.correlation import pairwise_correlations
from riskloom.operators.encoding import get_categorical_columns
from riskloom.operators.features import build_features, get_numeric_features
from riskloom.operators.frames import (
    aggregate_each_column,
    create_small_df,
    unpivot_columns,
)
from riskloom.operators.metrics import roc_auc, count_classes
from riskloom.operators.ordering import with_running_totals
from riskloom.operators.sampling import class_counts
from riskloom.plans.features import build_portfolio_features
from riskloom.schemas import APPLICATIONS, HISTORY_TABLES, KEY, LABEL, LOAD_DATE
from riskloom.sources.tables import read_loan_tables, read_table

__all__ = [
    "history_key_audit",
    "approx_column_cardinality",
    "default_rate_by_level",
    "feature_profile_by_outcome",
    "feature_auc_ranking",
    "weight_of_evidence",
    "correlated_feature_pairs",
]

MIN_CORRELATION = 0.7
WOE_BINS = 10

# 2 ** 15 HyperLogLog registers give a standard error of about 0.6%.
_SKETCH_BITS = 15
_TASKS_PER_SKETCH = 256


def history_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each history table for null and orphan keys, duplicate rows, applicant coverage and key skew."""
    tables = read_loan_tables(spark, data_dir)
    applicants = tables[APPLICATIONS].selectExpr(KEY, "true AS has_applied")

    def audit_table(table: str) -> DataFrame:
        # Group by all columns first to spread a hot key (e.g. a pooled account) across partitions.
        df = tables[table].drop(LOAD_DATE)
        key_counts = (
            df.groupBy(*df.columns)
            .agg(count("*").alias("copies"))
            .groupBy(KEY)
            .agg(F.sum("copies").alias("rows"), count("*").alias("distinct_rows"))
        )
        return key_counts.join(applicants, KEY, "full").selectExpr(
            f"'{table}' AS table_name",
            "zeroifnull(sum(rows)) AS row_count",
            f"zeroifnull(sum(rows) FILTER (WHERE {KEY} IS NULL)) AS null_key_rows",
            f"zeroifnull(sum(rows) FILTER (WHERE {KEY} IS NOT NULL AND has_applied IS NULL)) AS orphan_rows",
            "zeroifnull(sum(rows - distinct_rows)) AS repeated_rows",
            "count_if(has_applied AND rows IS NOT NULL) AS covered_applicants",
            "count_if(has_applied AND rows IS NULL) AS uncovered_applicants",
            f"zeroifnull(max(rows) FILTER (WHERE {KEY} IS NOT NULL)) AS largest_key_rows",
        )

    return reduce(DataFrame.union, map(audit_table, HISTORY_TABLES))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each input column's distinct count to detect constants, IDs and high-cardinality categoricals."""
    tables = read_loan_tables(spark, data_dir)
    placeholder_rows = [
        (table, column.upper(), 0, None)
        for table, df in tables.items()
        for column in df.columns
    ]
    all_columns_df = create_small_df(
        spark,
        placeholder_rows,
        "table_name string, column_name string, filled long, sketch binary",
    )
    return (
        reduce(
            DataFrame.union,
            (_build_column_sketches(*table) for table in tables.items()),
            all_columns_df,
        )
        .groupBy("table_name", "column_name")
        .agg(
            expr("sum(filled) AS filled"),
            expr(
                "least(hll_sketch_estimate(hll_union_agg(sketch)), sum(filled)) AS distinct_estimate"
            ),
        )
    )


def _build_column_sketches(table: str, df: DataFrame) -> DataFrame:
    """Build an HLL sketch per column and group of partitions, so no single task merges every partial sketch."""
    value_exprs = {
        column: sql_text.nan_to_null_sql(column, dtype) for column, dtype in df.dtypes
    }
    sketches = aggregate_each_column(
        df,
        df.columns,
        expr(f"spark_partition_id() DIV {_TASKS_PER_SKETCH}"),
        filled=lambda name: f"count({value_exprs[name]})",
        sketch=lambda name: f"hll_sketch_agg(nvl2({value_exprs[name]}, xxhash64({value_exprs[name]}), NULL), {_SKETCH_BITS})",
    )
    return sketches.select(lit(table), "*")


def default_rate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the applicant count, default rate and lift for each level of each categorical feature."""
    applications = read_table(spark, data_dir, APPLICATIONS)
    positives, negatives = class_counts(applications)
    unpivoted = unpivot_columns(
        applications, [LABEL], get_categorical_columns(applications), "string"
    )
    return count_classes(unpivoted, ["feature", "value"]).selectExpr(
        "feature",
        "value AS level_value",
        "positives + negatives AS applicants",
        "positives AS defaults",
        "defaults / applicants AS default_rate",
        f"try_divide(default_rate, try_divide({positives}, {positives + negatives})) AS lift",
    )


def feature_profile_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including the exact median, for each numeric feature by label."""
    features = build_portfolio_features(spark, data_dir)
    group_columns = ["feature", LABEL]
    value_counts = (
        unpivot_columns(features, [LABEL], get_numeric_features(features), "double")
        .groupBy(*group_columns, finite_or_null(col("value")).alias("value"))
        .agg(count("*").alias("rows"))
        .selectExpr("*", "nvl2(value, rows, 0) AS filled")
    )
    return (
        with_running_totals(value_counts, group_columns, "value", ["filled"])
        .groupBy(*group_columns)
        .agg(
            expr("sum(filled) AS filled"),
            expr("sum(rows - filled) AS missing"),
            expr("min(value) AS min_value"),
            expr(
                "min(value) FILTER (WHERE 2 * running_filled >= total_filled) AS median_value"
            ),
            expr("try_divide(sum(value * filled), sum(filled)) AS mean_value"),
            expr("max(value) AS max_value"),
        )
    )


def feature_auc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC AUC of each numeric feature.

    Values are cast to single precision so that means which differ only because of
    summation order still tie.
    """
    features = build_portfolio_features(spark, data_dir)
    columns = get_numeric_features(features)
    unpivoted = unpivot_columns(features, [LABEL], columns, "double")
    finite_values = unpivoted.filter(is_finite(col("value"))).withColumn(
        "value", to_float32(col("value"))
    )
    feature_names = create_small_df(
        spark, [(column.upper(),) for column in columns], "feature string"
    )
    aucs = feature_names.join(
        roc_auc(finite_values, "value", ["feature"]), "feature", "left"
    )
    return aucs.fillna(0, ["positives", "negatives"]).selectExpr(
        "feature", "positives", "negatives", "auc", "greatest(auc, 1 - auc) AS strength"
    )


def weight_of_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight of evidence (WoE) by decile and information value for each numeric feature.

    Unlike AUC, this captures non-monotonic risk and the signal in missing values, which go in
    bin 0. Tied values share a bin. A positive WoE indicates below-average risk. Each class count
    is smoothed by adding 0.5 so that a bin without defaults has a finite WoE.
    """
    features = build_portfolio_features(spark, data_dir)
    unpivoted = unpivot_columns(
        features, [LABEL], get_numeric_features(features), "double"
    )
    value_counts = count_classes(
        unpivoted.withColumn("value", to_float32(finite_or_null(col("value")))),
        ["feature", "value"],
    )
    non_null_counts = value_counts.selectExpr(
        "*", "nvl2(value, positives + negatives, 0) AS filled"
    )
    bin_expr = f"int(nvl2(value, (running_filled - filled) * {WOE_BINS} DIV total_filled + 1, 0)) AS bin_no"
    bins = (
        with_running_totals(non_null_counts, ["feature"], "value", ["filled"])
        .groupBy("feature", expr(bin_expr))
        .agg(
            expr("double(min(value)) AS lowest_value"),
            expr("double(max(value)) AS highest_value"),
            expr("sum(positives + negatives) AS applicants"),
            expr("sum(positives) AS defaults"),
        )
    )
    feature_window = Window.partitionBy("feature")
    good = expr("applicants - defaults + 0.5D")
    bad = expr("defaults + 0.5D")
    shares = bins.withColumns(
        {
            "good": good / F.sum(good).over(feature_window),
            "bad": bad / F.sum(bad).over(feature_window),
        }
    )
    return shares.selectExpr(
        *bins.columns,
        "ln(good / bad) AS weight_of_evidence",
        "sum((good - bad) * ln(good / bad)) OVER (PARTITION BY feature) AS information_value",
    )


def correlated_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of selected numeric features whose absolute correlation is at least ``MIN_CORRELATION``."""
    features = build_features(read_loan_tables(spark, data_dir))
    pairs = pairwise_correlations(features, get_numeric_features(features))
    return pairs.filter(F.abs(finite_or_null(col("correlation"))) >= MIN_CORRELATION)
