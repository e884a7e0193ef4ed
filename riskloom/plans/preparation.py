"""Preprocessing jobs: ordinal and one-hot encoding, binning, train/test split and class weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.models.binning import BINS, quantile_edges
from riskloom.operators import encoding
from riskloom.operators.features import build_features, get_numeric_features
from riskloom.operators.sampling import with_class_weights, with_holdout
from riskloom.schemas import APPLICATIONS, KEY, LABEL
from riskloom.sources.tables import read_loan_tables, read_table, write_table
from riskloom.storage import resolve_output_dir

__all__ = [
    "encode_categories",
    "one_hot_encode",
    "train_test_split",
    "class_weights",
    "quantile_bin_edges",
]


def encode_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ordinal-encode the string columns that meet the completeness threshold, and save the mapping."""
    applications = read_table(spark, data_dir, APPLICATIONS)
    columns = encoding.get_categorical_columns(applications)
    codes = encoding.fit_category_codes(applications, columns)
    saved_codes = write_table(
        codes, resolve_output_dir(spark, output_dir), "category_codes"
    )
    return encoding.apply_category_codes(applications, columns, saved_codes)


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the string columns that meet the completeness threshold, and save the ordered indicator names."""
    applications = read_table(spark, data_dir, APPLICATIONS)
    columns = encoding.get_categorical_columns(applications)
    indicators = encoding.fit_indicators(applications, columns)
    saved_indicators = write_table(
        indicators, resolve_output_dir(spark, output_dir), "indicators"
    )
    return encoding.apply_indicators(applications, columns, saved_indicators)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of the applicants, deterministically across runs and clusters."""
    split_df, test_count = with_holdout(
        read_table(spark, data_dir, APPLICATIONS).select(KEY, LABEL)
    )
    return split_df.withColumn("test_rows", lit(test_count).cast("bigint"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upweight the minority default class so that both classes have equal total weight in training."""
    return with_class_weights(
        read_table(spark, data_dir, APPLICATIONS).select(KEY, LABEL)
    )


def quantile_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edges of 256 approximate quantile bins for each selected numeric feature in one pass."""
    features = build_features(read_loan_tables(spark, data_dir))
    quantiles = quantile_edges(features, get_numeric_features(features), BINS)
    edges = quantiles.selectExpr(
        "feature", "filled", f"posexplode(slice(edges, 1, {BINS - 1}))"
    )
    return edges.selectExpr("feature", "pos + 1 AS edge_no", "col AS edge", "filled")
