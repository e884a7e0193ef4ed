"""Portfolio risk and delinquency reports that support lending decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    collect_list,
    desc,
    expr,
    grouping_id,
    lit,
    rint,
    sort_array,
    struct,
)

from riskloom.functions.numeric import sum_finite
from riskloom.models.linear import PROBABILITY_COLUMN
from riskloom.operators.ordering import with_deciles
from riskloom.operators.payments import roll_rates, vintage_curves
from riskloom.plans.evaluation import score_with_both_models
from riskloom.plans.scoring import load_scored_portfolio
from riskloom.schemas import CREDIT_CARD, KEY, LABEL, POS_CASH, PREVIOUS
from riskloom.sources.tables import read_loan_tables
from riskloom.storage import checkpoint

__all__ = [
    "gains_by_decile",
    "approval_cutoff_table",
    "model_swap_matrix",
    "portfolio_credit_at_risk",
    "delinquency_roll_rates",
    "arrears_vintage_curves",
]


def _applicant_counts() -> list[Column]:
    return [expr("count(*) AS applicants"), expr(f"count_if({LABEL} = 1) AS defaults")]


def _total_credit() -> Column:
    return sum_finite(col("amt_credit")).alias("credit")


def _sum_of_bands(measure: str, condition: str = "true") -> str:
    """Build SQL that sums ``measure`` over each ``band`` matching ``condition`` in the small array ``bands``."""
    return f"aggregate(filter(bands, band -> {condition}), 0D, (total, band) -> total + {measure})"


def gains_by_decile(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute default rate, lift and cumulative share of defaults by the logistic model's risk decile."""
    scored = checkpoint(
        load_scored_portfolio(spark, data_dir, model_dir).select(
            KEY, LABEL, PROBABILITY_COLUMN
        )
    )
    deciles = (
        with_deciles(scored, [desc(PROBABILITY_COLUMN), KEY], "decile")
        .groupBy("decile")
        .agg(*_applicant_counts(), avg(PROBABILITY_COLUMN).alias("mean_probability"))
    )
    total_defaults = _sum_of_bands("band.defaults")
    total_applicants = _sum_of_bands("band.applicants")
    cumulative_defaults = _sum_of_bands("band.defaults", "band.decile <= decile")
    return (
        deciles.agg(collect_list(struct("*")).alias("bands"))
        .selectExpr("inline(bands)", "bands")
        .selectExpr(
            *deciles.columns,
            "defaults / applicants AS default_rate",
            f"try_divide(defaults / applicants, {total_defaults} / {total_applicants}) AS lift",
            f"try_divide({cumulative_defaults}, {total_defaults}) AS captured_share",
        )
    )


def approval_cutoff_table(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute approval and decline counts and total approved credit for each cutoff from 1% to 99%.

    Applicants are pre-aggregated into about 100 bands, keyed by the lowest cutoff that approves them.
    """
    probability = col(PROBABILITY_COLUMN)
    nearest_percent = rint(probability * 100)
    # Compare against the cutoff itself so that rounding error cannot move an applicant across it.
    min_approval_cutoff = nearest_percent + (probability >= nearest_percent / 100).cast(
        "int"
    )
    bands = (
        load_scored_portfolio(spark, data_dir, model_dir)
        .groupBy(min_approval_cutoff.alias("admitted_from"))
        .agg(*_applicant_counts(), _total_credit())
        .agg(sort_array(collect_list(struct("*"))).alias("bands"))
    )
    good_count = "band.applicants - band.defaults"
    bad_count = "band.defaults"
    is_approved = "band.admitted_from <= cutoff_percent"
    is_declined = "band.admitted_from > cutoff_percent"
    return (
        bands.selectExpr("explode(sequence(1, 99)) AS cutoff_percent", "bands")
        .selectExpr(
            "cutoff_percent",
            f"bigint({_sum_of_bands(good_count, is_approved)}) AS approved_good",
            f"bigint({_sum_of_bands(bad_count, is_approved)}) AS approved_bad",
            f"bigint({_sum_of_bands(good_count, is_declined)}) AS declined_good",
            f"bigint({_sum_of_bands(bad_count, is_declined)}) AS declined_bad",
            f"{_sum_of_bands('band.credit', is_approved)} AS approved_credit",
        )
        .selectExpr(
            "*",
            "try_divide(approved_bad, approved_good + approved_bad) AS approved_default_rate",
        )
    )


def model_swap_matrix(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Cross-tabulate applicants, defaults and credit by logistic model and tree ensemble risk decile."""
    scored = checkpoint(
        score_with_both_models(spark, data_dir, model_dir).select(
            KEY, LABEL, "amt_credit", "linear", "margin"
        )
    )
    ranked = with_deciles(scored, [desc("linear"), KEY], "linear_decile")
    ranked = with_deciles(ranked, [desc("margin"), KEY], "tree_decile")
    return ranked.groupBy("linear_decile", "tree_decile").agg(
        *_applicant_counts(), _total_credit()
    )


def portfolio_credit_at_risk(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Roll up expected defaults and credit at risk by product and region rating.

    ``detail`` is 2 for a product and rating, 1 for a product's subtotal and 0 for the grand total.
    """
    group_columns = ("name_contract_type", "region_rating_client")
    totals = (
        load_scored_portfolio(spark, data_dir, model_dir)
        .rollup(*group_columns)
        .agg(
            (len(group_columns) - bit_count(grouping_id())).alias("detail"),
            *_applicant_counts(),
            F.sum(PROBABILITY_COLUMN).alias("expected_defaults"),
            _total_credit(),
            sum_finite(col("amt_credit") * col(PROBABILITY_COLUMN)).alias(
                "credit_at_risk"
            ),
        )
    )
    return totals.selectExpr("detail", "* EXCEPT (detail)")


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly roll rates between delinquency buckets for card and point-of-sale loans."""
    card_rates, pos_rates = (
        roll_rates(balances).select(lit(table).alias("table_name"), "*")
        for table, balances in read_loan_tables(
            spark, data_dir, [CREDIT_CARD, POS_CASH]
        ).items()
    )
    return card_rates.union(pos_rates)


def arrears_vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of loans over 30 days past due by yearly vintage and months on book."""
    tables = read_loan_tables(spark, data_dir, [PREVIOUS, CREDIT_CARD, POS_CASH])
    card_balances, pos_balances = (
        tables[table].select(
            lit(product).alias("product"), KEY, "sk_id_prev", "months_balance", "sk_dpd"
        )
        for product, table in (("card", CREDIT_CARD), ("pos", POS_CASH))
    )
    return vintage_curves(card_balances.union(pos_balances), tables[PREVIOUS])
