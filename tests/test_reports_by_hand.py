"""Test reports against hand-computed values for four synthetic applicants and four synthetic requests.

The logistic model scores the applicants 0.25, 0.5, 0.75 and 0.9. The single tree ranks both defaulters highest.
"""

from datetime import date, datetime
from math import log, sqrt

import pytest

from riskloom.models.linear import LinearModel, Scaler
from riskloom.models.trees import Node, Tree
from riskloom.operators.frames import create_small_df
from riskloom.plans import evaluation, monitoring, portfolio, profiling, streams
from riskloom.schemas import (
    APPLICATIONS,
    BUREAU,
    HISTORY_TABLES,
    TABLE_SCHEMAS,
    POS_CASH,
    PREVIOUS,
    REQUEST_SCHEMA,
    REQUESTS,
)
from riskloom.sources.artifacts import write_linear_model, write_trees
from riskloom.sources.tables import write_table
from tests.sample_requests import body
from tests.support import collect_sorted

APPLICANT_SCHEMA = (
    "sk_id_curr long, target int, name_contract_type string, region_rating_client long, amt_credit double,"
    " cnt_children long"
)
APPLICANTS = [
    (1, 0, "Cash", 1, 100.0, 0),
    (2, 1, "Cash", 1, 200.0, 1),
    (3, 0, "Cash", 2, None, 2),
    (4, 1, "Card", 2, 400.0, 3),
]
MONDAY = date(2025, 3, 31)
TUESDAY = datetime(2025, 4, 1)
WEDNESDAY = datetime(2025, 4, 2)
REQUEST_ROWS = [
    *[(1, TUESDAY, None, body(CNT_CHILDREN=0, NAME_CONTRACT_TYPE="Cash"))] * 2,
    (2, TUESDAY, None, body(CNT_CHILDREN=3, NAME_CONTRACT_TYPE="Lease")),
    (3, WEDNESDAY, None, body(CNT_CHILDREN="2", NAME_CONTRACT_TYPE="Lease")),
    (
        4,
        WEDNESDAY,
        None,
        body(CNT_CHILDREN=None, NAME_CONTRACT_TYPE="Card", AMT_CREDIT=None),
    ),
]
# Three loans originate in month -4. Loan 1 becomes delinquent at age 1, loan 2 is censored at age 2,
# and loan 3 becomes delinquent at age 3.
SNAPSHOTS = [
    (1, -5, 99),
    (1, -3, 31),
    (1, -1, 90),
    (2, -2, 30),
    (2, -1, None),
    (3, -4, 0),
    (3, -1, 45),
    (4, -1, 45),
]
HISTORIES = {
    BUREAU: [
        (key, loan, None, None, None, None)
        for key, loan in [(1, 10), (1, 10), (1, 11), (None, 12), (9, 13)]
    ],
    PREVIOUS: [
        (1, loan, None, None, day, None)
        for loan, day in [(1, -91), (1, -5), (2, -120), (3, -100)]
    ],
    POS_CASH: [(1, *snapshot, None) for snapshot in SNAPSHOTS],
}


@pytest.fixture(scope="module")
def check(spark, tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("lender"))
    placeholders = (
        f"-1 AS {column}"
        for column in ("amt_income_total", "amt_annuity", "days_employed", "days_birth")
    )
    write_table(
        create_small_df(spark, APPLICANTS, APPLICANT_SCHEMA).selectExpr(
            "*", *placeholders
        ),
        input_dir,
        APPLICATIONS,
    )
    write_table(
        create_small_df(spark, REQUEST_ROWS, REQUEST_SCHEMA), input_dir, REQUESTS
    )
    for table in HISTORY_TABLES:
        df = create_small_df(
            spark,
            HISTORIES.get(table, []),
            ", ".join(map(" ".join, TABLE_SCHEMAS[table].items())),
        )
        write_table(
            df.selectExpr("*", "DATE '2025-01-01' AS loaded_on"), input_dir, table
        )
    scaler = Scaler(("CNT_CHILDREN", "NAME_CONTRACT_TYPE_Card"), (0.0, 0.0), (1.0, 2.0))
    write_linear_model(spark, LinearModel(scaler, (log(3), 0.0), -log(3)), input_dir)
    root = Node(0, 1, 2, "AMT_CREDIT", 150.0, missing_left=True)
    write_trees(
        spark,
        [Tree([root, Node(1, leaf_value=-1.0), Node(2, leaf_value=1.0)])],
        input_dir,
    )

    def assert_job_output(job, expected, condition="true"):
        actual = collect_sorted(job(spark, input_dir).filter(condition))
        assert actual == [
            tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
            for row in expected
        ]

    return assert_job_output


def psi_term(actual, expected):
    return (actual - expected) * log(actual / expected)


def test_weight_of_evidence(check):
    low_risk = (1, 0, log(3), log(3))
    high_risk = (1, 1, -log(3), log(3))
    bins = [
        (0, None, None, *low_risk),
        (1, 100, 100, *low_risk),
        (4, 200, 200, *high_risk),
        (7, 400, 400, *high_risk),
    ]
    check(
        profiling.weight_of_evidence,
        [("AMT_CREDIT", *bin_row) for bin_row in bins],
        "feature = 'AMT_CREDIT'",
    )


def test_default_rate_by_level(check):
    levels = [("Card", 1, 1, 1.0, 2.0), ("Cash", 3, 1, 1 / 3, 2 / 3)]
    check(
        profiling.default_rate_by_level,
        [("NAME_CONTRACT_TYPE", *level) for level in levels],
    )


def test_feature_profile_by_outcome(check):
    expected = [
        ("AMT_CREDIT", 0, 1, 1, 100, 100, 100, 100),
        ("AMT_CREDIT", 1, 2, 0, 200, 200, 300, 400),
    ]
    check(profiling.feature_profile_by_outcome, expected, "feature = 'AMT_CREDIT'")


def test_history_key_audit(check):
    expected = [
        (BUREAU, 5, 1, 1, 1, 1, 3, 3),
        ("credit_card_balance", 0, 0, 0, 0, 0, 4, 0),
    ]
    check(profiling.history_key_audit, expected, "table_name < 'd'")


def test_model_auc_difference(check):
    # Each class has two applicants whose DeLong placement values differ between the models by 0.5 and 0,
    # giving a variance of 1/8.
    check(
        evaluation.model_auc_difference, [(0.75, 1.0, sqrt(1 / 8), 0.25 / sqrt(1 / 8))]
    )


def test_approval_cutoff_table(check):
    expected = [
        (20, 0, 0, 2, 2, 0, None),
        (50, 1, 0, 1, 2, 100, 0),
        (51, 1, 1, 1, 1, 300, 0.5),
        (80, 2, 1, 0, 1, 300, 1 / 3),
    ]
    check(
        portfolio.approval_cutoff_table, expected, "cutoff_percent IN (20, 50, 51, 80)"
    )


def test_model_swap_matrix(check):
    check(
        portfolio.model_swap_matrix,
        [(1, 3, 1, 1, 400), (3, 8, 1, 0, 0), (6, 1, 1, 1, 200), (8, 6, 1, 0, 100)],
    )


def test_portfolio_credit_at_risk(check):
    expected = [
        (0, None, None, 4, 2, 2.4, 700, 485.0),
        (1, "Card", None, 1, 1, 0.9, 400, 360.0),
        (1, "Cash", None, 3, 1, 1.5, 300, 125.0),
        (2, "Card", 2, 1, 1, 0.9, 400, 360.0),
        (2, "Cash", 1, 2, 1, 0.75, 300, 125.0),
        (2, "Cash", 2, 1, 0, 0.75, 0, 0.0),
    ]
    check(portfolio.portfolio_credit_at_risk, expected)


def test_arrears_vintage_curves(check):
    curve = [(1, 3, 1, 1 / 3), (2, 2, 0, 1 / 3), (3, 1, 1, 1.0)]
    check(portfolio.arrears_vintage_curves, [("pos", -1, *point) for point in curve])


def test_training_serving_skew(check):
    expected = [
        ("CNT_CHILDREN", 1.5, 1.0, 0.25, 2 / 3, -log(3) / 2),
        ("NAME_CONTRACT_TYPE_Card", 0.25, 0, 0.75, 1, 0),
    ]
    check(monitoring.training_serving_skew, expected)


def test_request_field_usage(check):
    expected = [
        ("CNT_CHILDREN", 4, 2, 1, 0, 1, 0, True, 0),
        ("NAME_CONTRACT_TYPE", 4, 0, 4, 0, 0, 0, False, 1),
    ]
    check(
        monitoring.request_field_usage,
        expected,
        "field_name IN ('CNT_CHILDREN', 'NAME_CONTRACT_TYPE')",
    )


def test_unseen_request_levels(check):
    check(
        monitoring.unseen_request_levels,
        [("NAME_CONTRACT_TYPE", "Lease", 2, TUESDAY, WEDNESDAY)],
    )


def test_weekly_feature_drift(check):
    psi = 2 * psi_term(0.5, 0.25) + 2 * psi_term(0.0001, 0.25)
    check(
        monitoring.weekly_feature_drift,
        [(MONDAY, "CNT_CHILDREN", 2, psi)],
        "feature = 'CNT_CHILDREN'",
    )


def test_stream_score_drift(check):
    expected = [
        (TUESDAY.date(), 2, psi_term(0.5, 0.25) + psi_term(0.5, 0.75), True),
        (WEDNESDAY.date(), 1, psi_term(1, 0.25) + psi_term(0.0001, 0.75), True),
    ]
    check(streams.stream_score_drift, expected)
