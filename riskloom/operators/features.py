"""Build the feature table: one row per application, with history aggregates and ratios."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from riskloom.functions import lending
from riskloom.operators.cleaning import drop_sparse_columns, nan_to_null
from riskloom.operators.frames import get_numeric_columns, require_columns
from riskloom.operators.summaries import SUMMARY_SPECS, summarize_history
from riskloom.schemas import APPLICATIONS, KEY, LABEL
from riskloom.storage import checkpoint_as_parquet

# Maps each ratio name to its function and the application fields passed to it.
RATIOS = {
    "credit_to_income_ratio": (
        lending.credit_to_income_ratio,
        "amt_credit",
        "amt_income_total",
    ),
    "annuity_to_income_ratio": (
        lending.annuity_to_income_ratio,
        "amt_annuity",
        "amt_income_total",
    ),
    "credit_to_annuity_ratio": (
        lending.credit_to_annuity_ratio,
        "amt_credit",
        "amt_annuity",
    ),
    "days_employed_percent": (
        lending.days_employed_percent,
        "days_employed",
        "days_birth",
    ),
    "income_per_child": (lending.income_per_child, "amt_income_total", "cnt_children"),
    "credit_per_child": (lending.credit_per_child, "amt_credit", "cnt_children"),
}


def build_ratio_columns(get_field: Callable[[str], Column]) -> dict[str, Column]:
    """Build the six ratio columns, using ``get_field`` to resolve operands from a table or a request."""
    return {
        name: function(*map(get_field, operands))
        for name, (function, *operands) in RATIOS.items()
    }


def with_ratios(applications_df: DataFrame) -> DataFrame:
    """Replace the ``days_employed`` sentinel with null and add the affordability and family ratios."""
    required_columns = [
        operand for _, *operands in RATIOS.values() for operand in operands
    ]
    require_columns(applications_df, required_columns, APPLICATIONS)
    days_employed = lending.sentinel_to_null(col("days_employed"))
    return applications_df.withColumns(
        {"days_employed": days_employed, **build_ratio_columns(col)}
    )


def join_summary(applications_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Left-join a summary with one row per applicant; applicants without history get nulls."""
    existing_columns = {column.lower() for column in applications_df.columns} - {KEY}
    duplicate_columns = [
        column for column in summary_df.columns if column.lower() in existing_columns
    ]
    if duplicate_columns:
        raise ValueError(
            f"the applications already have the columns {', '.join(duplicate_columns)}"
        )
    return applications_df.join(summary_df, KEY, "left")


def with_history(
    applications_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Join all five history summaries to the applications.

    Each history table is first aggregated to one row per applicant, which leaves it partitioned by
    the join key, so the five joins together shuffle the applications only once.
    """
    require_columns(applications_df, [KEY], APPLICATIONS)
    for table_name in SUMMARY_SPECS:
        applications_df = join_summary(
            applications_df, summarize_history(table_name, tables[table_name])
        )
    return applications_df


def build_unpruned_features(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the application columns, history aggregates and ratios, in that order, with NaN replaced by null."""
    return with_ratios(with_history(nan_to_null(tables[APPLICATIONS]), tables))


def build_features(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build the training table: checkpoint the unpruned features to avoid recomputation, then drop sparse columns."""
    require_columns(tables[APPLICATIONS], [LABEL], APPLICATIONS)
    return drop_sparse_columns(checkpoint_as_parquet(build_unpruned_features(tables)))


def get_feature_columns(df: DataFrame) -> list[str]:
    """Return all columns except the key and the label, in schema order."""
    return [column for column in df.columns if column not in (KEY, LABEL)]


def get_numeric_features(df: DataFrame) -> list[str]:
    return [column for column in get_numeric_columns(df) if column not in (KEY, LABEL)]
