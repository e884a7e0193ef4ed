"""Payment statistics: per-loan, trailing-window and point-in-time summaries, roll rates and vintage curves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    lead,
    least,
    lit,
    product,
    when,
)

from riskloom.operators.summaries import (
    SUMMARY_SPECS,
    compute_partials,
    finalize_partials,
    summarize_history,
    with_payment_behaviour,
)
from riskloom.schemas import INSTALLMENTS, KEY

RECENT_WINDOWS = (90, 365, 730)

# Arrears bands in increments of 30 days past due.
ARREARS_BANDS = ("current", "1-30", "31-60", "61-90", "over 90")
BAD_LOAN_DPD_THRESHOLD = 30


def summarize_by_loan(installments: DataFrame) -> DataFrame:
    """Aggregate payments per loan and then per applicant, so that every loan has equal weight."""
    payments = with_payment_behaviour(installments).filter(
        col(KEY).isNotNull() & col("sk_id_prev").isNotNull()
    )
    loans = payments.groupBy(KEY, "sk_id_prev").agg(
        F.max("days_past_due").alias("worst"), avg("payment_fraction").alias("fraction")
    )
    return loans.groupBy(KEY).agg(
        count("*").alias("loans"),
        count_if(col("worst") > 0).alias("late_loans"),
        avg("worst").alias("mean_worst_days_past_due"),
        F.min("fraction").alias("lowest_loan_fraction"),
    )


def summarize_recent(
    installments: DataFrame, windows: Sequence[int] = RECENT_WINDOWS
) -> DataFrame:
    """Summarise the instalments due within each trailing window. ``windows`` holds the lengths in days."""
    due_day = col("days_instalment")
    windowed_df = (
        installments.filter(due_day.between(-max(windows), 0))
        .withColumn("window_days", explode(lit(list(windows))))
        .filter(due_day >= -col("window_days"))
    )
    return summarize_history(INSTALLMENTS, windowed_df, [KEY, "window_days"])


def summarize_as_of(installments: DataFrame, decisions: DataFrame) -> DataFrame:
    """Compute the point-in-time instalment summary from data known strictly before each ``days_decision``.

    Joining decisions to payments would multiply a pooled account's rows by its number of decisions.
    Instead, payments are pre-aggregated to one row per applicant and day, unioned with the decisions,
    and accumulated in one window. Each applicant's window partition is therefore bounded by the
    number of days, regardless of how many payments they have.
    """
    spec = SUMMARY_SPECS[INSTALLMENTS]
    effective_day = floor(coalesce("days_entry_payment", "days_instalment"))
    payments = with_payment_behaviour(installments).withColumn("day", effective_day)
    daily_partials = compute_partials(payments, [KEY, "day"], spec)
    decision_days = (
        decisions.select(KEY, col("days_decision").alias("day")).dropna().distinct()
    )
    timeline = daily_partials.withColumn("is_payment", lit(True)).unionByName(
        decision_days.withColumn("is_payment", lit(False)), allowMissingColumns=True
    )
    # Sort each decision before same-day payments so that they cannot leak into its summary.
    window_clause = (
        f"OVER (PARTITION BY {KEY} ORDER BY day, is_payment ROWS UNBOUNDED PRECEDING)"
    )
    cumulative_df = timeline.selectExpr(
        KEY,
        "day AS days_decision",
        "is_payment",
        *(
            f"{agg.merge}({agg.name}) {window_clause} AS {agg.name}"
            for agg in spec.parts
        ),
    )
    return finalize_partials(
        cumulative_df.filter("NOT is_payment"), [KEY, "days_decision"], [spec]
    )


def roll_rates(balances: DataFrame) -> DataFrame:
    """Compute month-to-month transition rates between arrears bands.

    Each loan's worst snapshot per month is used, and only consecutive months count as a transition.
    The window is partitioned by loan with one row per month, which avoids skew from pooled accounts.
    """
    loan_keys = [KEY, "sk_id_prev"]
    month_col = "months_balance"
    band_index = least(
        ceil(greatest(F.max("sk_dpd"), lit(0)) / 30), lit(len(ARREARS_BANDS) - 1)
    )
    band = get(lit(list(ARREARS_BANDS)), band_index.cast("int")).alias("from_band")
    monthly_df = (
        balances.dropna(subset=[*loan_keys, month_col, "sk_dpd"])
        .groupBy(*loan_keys, month_col)
        .agg(band)
    )
    window = Window.partitionBy(*loan_keys).orderBy(month_col)
    is_next_month = lead(month_col).over(window) - 1 == col(month_col)
    return (
        monthly_df.select(
            "from_band",
            when(is_next_month, lead("from_band").over(window)).alias("to_band"),
        )
        .dropna()
        .groupBy("from_band", "to_band")
        .agg(count("*").alias("moves"))
        .selectExpr(
            "*", "moves / sum(moves) OVER (PARTITION BY from_band) AS roll_rate"
        )
    )


def vintage_curves(balances: DataFrame, applications: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier cumulative bad rate by ``product``, origination year and months on book.

    A loan originates in the month of its earliest decision. It goes bad at its first snapshot over 30 days past
    due or is otherwise censored at its last, so early exits do not bias the rate downwards. Snapshots are aggregated
    to one row per loan and month before the join, and the windows process one row per month on book.
    """
    loan_keys = [KEY, "sk_id_prev"]
    originations = applications.groupBy(*loan_keys).agg(
        floor(F.min("days_decision") / 30).alias("start")
    )
    monthly_df = (
        balances.filter("sk_dpd IS NOT NULL")
        .groupBy("product", *loan_keys, "months_balance")
        .agg((F.max("sk_dpd") > BAD_LOAN_DPD_THRESHOLD).alias("is_bad"))
    )
    loans = (
        monthly_df.join(originations, loan_keys)
        .withColumns(
            {"age": expr("months_balance - start"), "vintage": floor(col("start") / 12)}
        )
        .filter("age >= 0")
        .groupBy("product", *loan_keys, "vintage")
        .agg(
            expr("min(age) FILTER (WHERE is_bad) AS bad_age"),
            F.max("age").alias("last_age"),
        )
    )
    exits = loans.groupBy(
        "product", "vintage", coalesce("bad_age", "last_age").alias("months_on_book")
    ).agg(count("*").alias("ended"), count("bad_age").alias("went_bad"))
    cohort_window = Window.partitionBy("product", "vintage")
    survival = product(expr("1 - went_bad / at_risk")).over(
        cohort_window.orderBy("months_on_book")
    )
    return exits.withColumn(
        "at_risk", F.sum("ended").over(cohort_window.orderBy(desc("months_on_book")))
    ).select(
        "product",
        "vintage",
        "months_on_book",
        "at_risk",
        "went_bad",
        (1 - survival).alias("cumulative_bad_rate"),
    )
