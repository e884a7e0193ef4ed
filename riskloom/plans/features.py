"""Jobs that build per-applicant features from the loan tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import payments
from riskloom.operators.cleaning import compute_completeness, drop_sparse_columns
from riskloom.operators.features import (
    RATIOS,
    get_feature_columns,
    build_unpruned_features,
    with_history,
    with_ratios,
)
from riskloom.operators.frames import (
    require_columns,
    create_small_df,
    get_string_columns,
)
from riskloom.operators.summaries import (
    HISTORY_COLUMNS,
    summarize_history,
    with_payment_behaviour,
)
from riskloom.schemas import (
    APPLICATIONS,
    BUREAU,
    CREDIT_CARD,
    INSTALLMENTS,
    KEY,
    LABEL,
    POS_CASH,
    PREVIOUS,
)
from riskloom.sources.artifacts import read_manifest, write_manifest
from riskloom.sources.tables import read_loan_tables, read_table, write_table
from riskloom.storage import checkpoint, resolve_output_dir

__all__ = [
    "build_feature_table",
    "export_feature_manifest",
    "column_completeness",
    "bureau_summary",
    "previous_summary",
    "installments_summary",
    "credit_card_summary",
    "pos_cash_summary",
    "join_history_summaries",
    "application_ratios",
    "payment_behaviour",
    "loan_level_features",
    "recent_payment_features",
    "backfill_payment_features",
]


def build_portfolio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all applicants with their application columns, history aggregates and ratios."""
    return build_unpruned_features(read_loan_tables(spark, data_dir))


def publish_features(tables: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
    """Write the training table as ``features`` and return its engineered columns.

    The written schema depends on the data, but the returned schema is fixed: columns dropped
    as too sparse are returned as all-null columns.
    """
    require_columns(tables[APPLICATIONS], [LABEL], APPLICATIONS)
    unpruned_df = checkpoint(build_unpruned_features(tables))
    written_df = write_table(drop_sparse_columns(unpruned_df), output_dir, "features")
    dtypes = dict(unpruned_df.dtypes)
    retained_columns = set(written_df.columns)
    return written_df.selectExpr(
        *(
            (
                column
                if column in retained_columns
                else f"CAST(NULL AS {dtypes[column]}) AS {column}"
            )
            for column in (KEY, LABEL, "days_employed", *HISTORY_COLUMNS, *RATIOS)
        )
    )


def build_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the training table: aggregate history, derive ratios and drop sparse columns."""
    output_dir = resolve_output_dir(spark, output_dir)
    tables = read_loan_tables(
        spark, data_dir, quarantine_dir=f"{output_dir}/quarantine"
    )
    return publish_features(tables, output_dir)


def export_feature_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ordered feature manifest shared by training and scoring, then read it back."""
    output_dir = resolve_output_dir(spark, output_dir)
    pruned_df = drop_sparse_columns(build_portfolio_features(spark, data_dir))
    write_manifest(
        spark, [column.upper() for column in get_feature_columns(pruned_df)], output_dir
    )
    string_features = {column.upper() for column in get_string_columns(pruned_df)}
    manifest_entries = enumerate(read_manifest(spark, output_dir), start=1)
    rows = [
        (ordinal, feature, feature in string_features)
        for ordinal, feature in manifest_entries
    ]
    return create_small_df(spark, rows, "ordinal int, feature string, is_text boolean")


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each candidate feature's completeness and whether it meets the threshold to be retained."""
    features_df = build_portfolio_features(spark, data_dir)
    return compute_completeness(
        features_df, get_feature_columns(features_df)
    ).withColumnRenamed("row_count", "applicants")


def bureau_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the count, recency and outstanding debt of each applicant's loans at other lenders."""
    return summarize_history(BUREAU, read_table(spark, data_dir, BUREAU))


def previous_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the count, amount and term of each applicant's previous applications with this lender."""
    return summarize_history(PREVIOUS, read_table(spark, data_dir, PREVIOUS))


def installments_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate days past due, fraction paid and payment amount over each applicant's instalments."""
    return summarize_history(INSTALLMENTS, read_table(spark, data_dir, INSTALLMENTS))


def credit_card_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's monthly credit card balances, drawings and days past due."""
    return summarize_history(CREDIT_CARD, read_table(spark, data_dir, CREDIT_CARD))


def pos_cash_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's days past due and remaining instalments on point-of-sale and cash loans."""
    return summarize_history(POS_CASH, read_table(spark, data_dir, POS_CASH))


def join_history_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join all five history summaries to the applicants. Missing history yields null, not 0."""
    tables = read_loan_tables(spark, data_dir)
    return with_history(tables[APPLICATIONS], tables).select(KEY, *HISTORY_COLUMNS)


def application_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the affordability and family ratios from the application table alone."""
    return with_ratios(read_table(spark, data_dir, APPLICATIONS)).select(
        KEY, "days_employed", *RATIOS
    )


def payment_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's delay and the fraction of the instalment it covered."""
    metric_columns = (
        "payment_delay",
        "days_past_due",
        "payment_fraction",
        "amt_payment",
    )
    behaviour_df = with_payment_behaviour(read_table(spark, data_dir, INSTALLMENTS))
    return behaviour_df.select(KEY, "sk_id_prev", "instalment_no", *metric_columns)


def loan_level_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments per loan, then per applicant, so loans are weighted equally regardless of term."""
    return payments.summarize_by_loan(read_table(spark, data_dir, INSTALLMENTS))


def recent_payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the instalments due in the last 90, 365 and 730 days."""
    return payments.summarize_recent(read_table(spark, data_dir, INSTALLMENTS))


def backfill_payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time payment features before each past credit decision, to backtest without leakage."""
    tables = read_loan_tables(spark, data_dir, [INSTALLMENTS, PREVIOUS])
    return payments.summarize_as_of(tables[INSTALLMENTS], tables[PREVIOUS])
