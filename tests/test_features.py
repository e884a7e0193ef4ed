"""Tests for feature engineering with missing values, division by zero and missing history."""

import pytest
from pyspark.sql.functions import lit

from riskloom.operators import cleaning, features, payments, summaries
from riskloom.operators.frames import create_small_df
from riskloom.plans.features import build_feature_table, bureau_summary
from riskloom.schemas import (
    APPLICATIONS,
    BUREAU,
    INSTALLMENTS,
    KEY,
    TABLE_SCHEMAS,
    LOAN_TABLES,
)
from riskloom.sources.tables import read_loan_tables, read_table
from tests.support import INF, NAN, get_physical_plan, collect_sorted

PAYMENT_SCHEMA = (
    "sk_id_curr long, sk_id_prev long, days_instalment double, days_entry_payment double,"
    " amt_instalment double, amt_payment double"
)


@pytest.mark.parametrize(
    "due_day, paid_day, due, paid, expected",
    [
        (-100.0, -94.0, 100.0, 50.0, (6.0, 6.0, 0.5, 50.0)),
        (-70.0, -75.0, 100.0, 150.0, (-5.0, 0.0, 1.5, 150.0)),
        (-40.0, None, 0.0, 10.0, (None, 0.0, None, 10.0)),
        (NAN, -3.0, 0.0, 0.0, (None, 0.0, None, 0.0)),
        (-40.0, INF, INF, 10.0, (None, None, 0.0, 10.0)),
        (-40.0, -INF, 10.0, INF, (None, 0.0, None, None)),
        (INF, INF, NAN, 5.0, (None, 0.0, None, 5.0)),
    ],
)
def test_payment_behaviour(spark, due_day, paid_day, due, paid, expected):
    payment_df = create_small_df(
        spark, [(1, 1, due_day, paid_day, due, paid)], PAYMENT_SCHEMA
    )
    metric_columns = (
        "payment_delay",
        "days_past_due",
        "payment_fraction",
        "amt_payment",
    )
    assert collect_sorted(
        summaries.with_payment_behaviour(payment_df).select(*metric_columns)
    ) == [expected]


def test_distinguishes_missing_history_from_history_with_null_values(spark):
    rows = [
        (1, 10, -100.0, -94.0, 100.0, 50.0),
        (1, 10, -70.0, -75.0, 100.0, 150.0),
        (1, 11, -40.0, -40.0, 0.0, 10.0),
        (2, None, -30.0, None, 100.0, NAN),
        (9, 90, -10.0, -5.0, 0.0, 0.0),
        (None, 91, -10.0, -5.0, 1.0, 1.0),
    ]
    summary_df = summaries.summarize_history(
        INSTALLMENTS, create_small_df(spark, rows, PAYMENT_SCHEMA)
    )
    applicants_df = create_small_df(
        spark, [(1,), (2,), (3,), (None,)], "sk_id_curr long"
    )
    assert collect_sorted(features.join_summary(applicants_df, summary_df)) == [
        (None,) * 9,
        (1, 3, 6.0, 2.0, 6.0, 1.0, 0.5, 70.0, 210.0),
        (2, 0, 0.0, 0.0, 0.0, None, None, None, 0.0),
        (3, *(None,) * 8),
    ]


def test_summarize_supports_custom_spec(spark):
    rows = [("a", INF), ("a", -INF), ("b", INF), ("b", 1.0), ("c", NAN)]
    spec = summaries.SummarySpec("shop", {"spend": ["count", "sum", "mean", "min"]})
    result = summaries.summarize(
        create_small_df(spark, rows, "shop string, spend double"), ["shop"], spec
    )
    assert result.columns[1:] == [
        "shop_spend_count",
        "shop_spend_sum",
        "shop_spend_mean",
        "shop_spend_min",
    ]
    assert collect_sorted(result) == [
        ("a", 2, None, None, -INF),
        ("b", 2, INF, INF, 1.0),
        ("c", 0, 0.0, None, None),
    ]


def test_ratios_are_null_where_undefined(spark):
    schema = (
        "sk_id_curr long, amt_income_total double, amt_credit double, amt_annuity double,"
        " days_employed long, days_birth long, cnt_children long"
    )
    rows = [
        (1, 100000.0, 400000.0, 20000.0, -1000, -10000, 1),
        (2, 50000.0, 100000.0, NAN, 365243, -20000, 0),
        (3, 0.0, 90000.0, 0.0, -500, 0, -1),
        (4, 1e-300, 1e300, INF, None, -100, None),
    ]
    result = features.with_ratios(create_small_df(spark, rows, schema))
    assert collect_sorted(result.select(KEY, "days_employed", *features.RATIOS)) == [
        (1, -1000, 4.0, 0.2, 20.0, 0.1, 50000.0, 200000.0),
        (2, None, 2.0, None, None, None, 50000.0, 100000.0),
        (3, -500, None, None, None, None, None, None),
        (4, None, None, None, 0.0, None, None, None),
    ]


def test_drop_sparse_columns_keeps_column_at_threshold(spark):
    df = spark.range(10).selectExpr(
        "bigint(NULL) AS sk_id_curr",
        "'' AS blank",
        "if(id < 7, id, NULL) AS `seven.tenths`",
        "if(id < 6, id, NULL) AS six_tenths",
        "if(id < 6, 1D, double('nan')) AS mostly_nan",
        "double('inf') AS infinite",
    )
    assert cleaning.drop_sparse_columns(df).columns == [
        KEY,
        "blank",
        "seven.tenths",
        "infinite",
    ]


def test_raises_on_column_name_collision_or_missing_column(spark, tiny_dir):
    tables = read_loan_tables(spark, tiny_dir)
    conflicting_df = tables[APPLICATIONS].withColumn("POS_SK_DPD_MAX", lit(1))
    with pytest.raises(ValueError, match="already have the columns pos_sk_dpd_max"):
        features.with_history(conflicting_df, tables)
    for table, column in [
        (BUREAU, "days_credit"),
        (INSTALLMENTS, "amt_payment"),
        (APPLICATIONS, "days_birth"),
    ]:
        with pytest.raises(ValueError, match=f"lacks the columns {column}"):
            features.build_unpruned_features(
                {**tables, table: tables[table].drop(column)}
            )


def test_declared_schemas_match_stored_tables(spark, tiny_dir):
    for table in LOAN_TABLES:
        stored_df = spark.read.parquet(f"{tiny_dir}/{table}.parquet").drop("loaded_on")
        assert stored_df.dtypes == list(TABLE_SCHEMAS[table].items())


def test_feature_table_excludes_sparse_columns_and_is_overwritten_on_rerun(
    spark, tiny_dir, folder
):
    for _ in range(2):
        result = build_feature_table(spark, tiny_dir, folder)
    written_df = read_table(spark, folder, "features")
    sparse_prefixes = (
        "cc_",
        "ext_source_1",
        "car_age_years",
        "job_family",
        "officer_note",
    )
    candidates = [
        *TABLE_SCHEMAS[APPLICATIONS],
        *summaries.HISTORY_COLUMNS,
        *features.RATIOS,
    ]
    assert written_df.columns == [
        column for column in candidates if not column.startswith(sparse_prefixes)
    ]
    assert len(features.get_feature_columns(written_df)) == 101
    assert written_df.count() == read_table(spark, tiny_dir, APPLICATIONS).count()
    assert result.filter("cc_sk_dpd_max IS NOT NULL").isEmpty()


def test_summary_prunes_columns_and_shuffles_once(spark, tiny_dir):
    plan = get_physical_plan(bureau_summary(spark, tiny_dir))
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan and "credit_status" not in plan


def test_as_of_summary_uses_only_payments_strictly_before_decision(spark):
    rows = [
        (1, 10, -50.0, -30.5, 10.0, 10.0),
        (1, 10, -40.0, -30.0, 10.0, 20.0),
        (1, 10, -20.0, INF, 10.0, 40.0),
        (1, 10, NAN, None, 10.0, 80.0),
    ]
    decision_rows = [(1, -31), (1, -30), (1, -30), (1, -29), (1, 0), (1, None), (2, 0)]
    decisions_df = create_small_df(
        spark, decision_rows, "sk_id_curr long, days_decision long"
    )
    result = payments.summarize_as_of(
        create_small_df(spark, rows, PAYMENT_SCHEMA), decisions_df
    )
    assert collect_sorted(
        result.select(KEY, "days_decision", "instal_amt_payment_sum")
    ) == [
        (1, -31, None),
        (1, -30, 10.0),
        (1, -29, 30.0),
        (1, 0, 70.0),
        (2, 0, None),
    ]
    assert "Join" not in get_physical_plan(result)


def test_lookback_window_bounds_are_inclusive(spark):
    rows = [
        (1, 10, due_day, due_day, 1.0, 1.0)
        for due_day in (1.0, 0.0, -90.0, -90.5, -730.0, -731.0, NAN, None)
    ]
    result = payments.summarize_recent(create_small_df(spark, rows, PAYMENT_SCHEMA))
    assert collect_sorted(result.select("window_days", "instal_sk_id_prev_count")) == [
        (90, 2),
        (365, 3),
        (730, 4),
    ]


def test_roll_rates_use_max_dpd_of_consecutive_months(spark):
    monthly_dpd = [
        (-7, 0),
        (-6, 0),
        (-6, 30),
        (-5, 31),
        (-4, None),
        (-3, 400),
        (-2, 0),
        (-1, -5),
    ]
    rows = [(1, 10, *snapshot) for snapshot in monthly_dpd] + [
        (1, 11, 0, 70),
        (1, None, -1, 0),
        (1, None, 0, 70),
    ]
    balances_df = create_small_df(
        spark, rows, "sk_id_curr long, sk_id_prev long, months_balance int, sk_dpd long"
    )
    assert collect_sorted(payments.roll_rates(balances_df)) == [
        ("1-30", "31-60", 1, 1.0),
        ("current", "1-30", 1, 0.5),
        ("current", "current", 1, 0.5),
        ("over 90", "current", 1, 1.0),
    ]
