"""A small synthetic scoring model and sample requests for tests."""

import json
from datetime import datetime

from riskloom.models.linear import LinearModel, Scaler
from riskloom.operators.frames import create_small_df
from riskloom.operators.summaries import HISTORY_COLUMNS
from riskloom.schemas import REQUEST_SCHEMA

_FEATURES, _CENTERS, _SCALES, _WEIGHTS = zip(
    ("AMT_INCOME_TOTAL", 100000.0, 50000.0, -0.5),
    ("AMT_CREDIT", 400000.0, 200000.0, 0.25),
    ("AMT_ANNUITY", 20000.0, 10000.0, 0.1),
    ("DAYS_EMPLOYED", -2000.0, 1000.0, 0.2),
    ("NAME_CONTRACT_TYPE_Term loan", 0.5, 0.5, 0.3),
    ("CNT_CHILDREN", 1.0, 1.0, 0.1),
)
MODEL = LinearModel(Scaler(_FEATURES, _CENTERS, _SCALES), _WEIGHTS, -1.0)

# Every feature of this application standardizes to 1.0, so its margin is -0.55.
APPLICATION = {
    "AMT_INCOME_TOTAL": 150000,
    "AMT_CREDIT": 600000,
    "AMT_ANNUITY": 30000,
    "DAYS_EMPLOYED": -1000,
    "NAME_CONTRACT_TYPE": "Term loan",
    "CNT_CHILDREN": 2,
}


def body(without=(), **overrides):
    return json.dumps(
        {k: v for k, v in (APPLICATION | overrides).items() if k not in without}
    )


def make_request_log(spark, bodies):
    rows = [
        (i, datetime(2025, 4, 1), None, payload) for i, payload in enumerate(bodies)
    ]
    return create_small_df(spark, rows, REQUEST_SCHEMA)


def make_empty_history(spark):
    return spark.range(0).selectExpr(
        *(f"id AS {name}" for name in ("sk_id_curr", *HISTORY_COLUMNS))
    )
