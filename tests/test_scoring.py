"""Tests for request validation and scoring. Request bodies are synthetic, and many are deliberately malformed."""

import json
import random
import time
from dataclasses import replace

import pytest
from pyspark.sql.functions import map_keys, sort_array

from riskloom.cli import main
from riskloom.models.linear import PROBABILITY_COLUMN
from riskloom.operators.alignment import align_columns, align_fields, to_dense
from riskloom.operators.frames import create_small_df
from riskloom.operators.serving import with_request_scores
from riskloom.operators.summaries import HISTORY_COLUMNS
from riskloom.operators.validation import (
    check_requests,
    to_typed_requests,
    get_valid_requests,
    with_parsed_fields,
)
from riskloom.plans.scoring import (
    score_request_files,
    daily_review_queue,
    score_requests,
)
from riskloom.session import overridden
from riskloom.sources import artifacts
from riskloom.sources.tables import read_table
from tests.sample_requests import APPLICATION, MODEL, body, make_request_log
from tests.support import INF, NAN, logistic, get_physical_plan

EXPECTED_ERRORS = {
    body(): [],
    f" \n{body()}\r\n": [],
    body(
        AMT_CREDIT="-1.5e3",
        AMT_ANNUITY=True,
        DAYS_EMPLOYED="3.0",
        NAME_CONTRACT_TYPE="",
    ): [],
    '{"AMT_CREDIT": [1], "X": {}, ' + body(X=1)[1:]: [],
    body(NOTE='{"a": [1]}' * 20_000): [],
    body()[:-1] + ', "AMT_CREDIT": null}': ["AMT_CREDIT"],
    body(["AMT_CREDIT"], amt_credit=1): ["AMT_CREDIT"],
    body(AMT_CREDIT="120,000", AMT_ANNUITY=""): ["AMT_ANNUITY", "AMT_CREDIT"],
    body(AMT_CREDIT="NaN", AMT_ANNUITY="1\n"): ["AMT_ANNUITY", "AMT_CREDIT"],
    body(DAYS_EMPLOYED=3.5, NAME_CONTRACT_TYPE=7): [
        "DAYS_EMPLOYED",
        "NAME_CONTRACT_TYPE",
    ],
    body(AMT_CREDIT=[1], a={}, Z=[]): ["AMT_CREDIT", "Z", "a"],
    "{}": sorted(APPLICATION.keys() - {"CNT_CHILDREN"}),
    **dict.fromkeys(
        [
            None,
            "",
            "null",
            "7",
            f"[{body()}]",
            body()[:-1],
            body().replace('"', "'"),
            body(X=NAN),
        ],
        ["BODY"],
    ),
    **{body() + suffix: ["BODY"] for suffix in (" x", "]", "{}", ",{}", ',{"0":0}]')},
}

EXPECTED_MARGINS = {
    body(): -0.55,
    body(AMT_CREDIT="600000", DAYS_EMPLOYED=-1000.0, UNKNOWN=3): -0.55,
    body().replace("Term", "\\u0054erm"): -0.55,
    body(NAME_CONTRACT_TYPE="term loan"): -1.15,
    body(DAYS_EMPLOYED=365243): -0.35,
    body(DAYS_EMPLOYED="365243"): -0.35,
    body(["CNT_CHILDREN"]): -0.75,
    body(CNT_CHILDREN=None): -0.75,
    body(CNT_CHILDREN="2"): -0.75,
    body(["CNT_CHILDREN"], cnt_children=2): -0.75,
    body(CNT_CHILDREN=True): -0.65,
    body(["CNT_CHILDREN"], CNT="CHILDREN"): -0.65,
    body(NAME_CONTRACT="TYPE_Term loan"): -0.55,
    body(**{"NAME_CONTRACT_TYPE_Term loan": 0}): -1.15,
    body()[:-1] + ', "CNT_CHILDREN": 3}': -0.45,
}


def collect_column(df, column):
    return [value for _, value in sorted(df.select("request_id", column).collect())]


def test_errors_list_invalid_fields(spark):
    actual = collect_column(
        check_requests(make_request_log(spark, EXPECTED_ERRORS)), "errors"
    )
    assert dict(zip(EXPECTED_ERRORS, actual)) == EXPECTED_ERRORS


def test_parsing_fuzzed_bodies_matches_strict_json_parser(spark):
    def parse_field_names(text):
        try:
            parsed = json.loads(text, parse_constant=lambda constant: json.loads(""))
        except ValueError:
            return None
        return sorted(parsed) if isinstance(parsed, dict) else None

    rng = random.Random(7)
    bodies = []
    for _ in range(5000):
        characters = list(
            '{"a": -1.5e3, "b": "x\\"y", "c": [0, {"d": null}], "e": true, "a": 10}'
        )
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(characters) + 1)
            characters[pos : pos + rng.randint(0, 1)] = rng.choices(
                '{}[],:"\\ \t0.e-/', k=rng.randint(0, 1)
            )
        bodies.append("".join(characters))
    actual = collect_column(
        with_parsed_fields(make_request_log(spark, bodies)),
        sort_array(map_keys("fields")),
    )
    assert dict(zip(bodies, actual)) == {
        text: parse_field_names(text) for text in bodies
    }


def test_parsing_preserves_field_names_and_string_values(spark):
    fragments = [
        " ",
        "a",
        "7",
        "u0022",
        r"\"",
        r"\\",
        r"\u0022",
        r"\u005c",
        r"\u0020",
        r"\n",
        r"\u00e9",
    ]
    rng = random.Random(3)
    escaped_strings = [
        "".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(3000)
    ]
    bodies = [
        f'{{"{name}": "{text}", "huge": -1e999}}'
        for name, text in zip(escaped_strings, escaped_strings[1:])
    ]
    checked_df = check_requests(make_request_log(spark, bodies))
    actual = zip(
        collect_column(checked_df, "texts"), collect_column(checked_df, "numbers")
    )
    assert [texts | numbers for texts, numbers in actual] == list(
        map(json.loads, bodies)
    )


def test_duplicate_key_in_large_body_keeps_last_value_with_low_overhead(spark):
    def time_validation(text):
        start = time.perf_counter()
        (numbers,) = collect_column(
            check_requests(make_request_log(spark, [text])), "numbers"
        )
        return time.perf_counter() - start, numbers

    base_body = body(**{f"F{i}": i for i in range(16_000)})
    (base_seconds, numbers), (seconds, deduplicated) = time_validation(
        base_body
    ), time_validation(base_body[:-1] + ', "F7": -1}')
    assert deduplicated == numbers | {"F7": -1}
    assert seconds < 3 * base_seconds + 2


def test_bodies_exceeding_parser_limits_are_quarantined(spark):
    def make_body_with_number(num_digits):
        return body()[:-1] + f', "X": {"1" * num_digits}}}'

    bodies = [
        body(**{"N" * 50_000: 1}),
        make_body_with_number(1001),
        body(**{"N" * 49_000: 1}),
        make_body_with_number(1000),
    ]
    assert collect_column(
        check_requests(make_request_log(spark, bodies)), "errors"
    ) == [["BODY"], ["BODY"], [], []]


def test_fields_are_aligned_scaled_and_weighted(spark):
    actual = collect_column(
        with_request_scores(make_request_log(spark, EXPECTED_MARGINS), MODEL),
        PROBABILITY_COLUMN,
    )
    assert dict(zip(EXPECTED_MARGINS, actual)) == pytest.approx(
        {k: logistic(v) for k, v in EXPECTED_MARGINS.items()}
    )


def test_scoring_ignores_field_order_and_handles_extreme_values(spark):
    fields = [
        (name, value * 1.37)
        for name, value in APPLICATION.items()
        if name.startswith(("AMT", "CNT"))
    ]
    fields += [("DAYS_EMPLOYED", -7), ("NAME_CONTRACT_TYPE", "Term loan")]
    shuffled = [
        json.dumps(dict(random.Random(seed).sample(fields, len(fields))))
        for seed in range(20)
    ]
    extreme = [body(AMT_CREDIT=1e300), body(AMT_CREDIT=1e300, AMT_INCOME_TOTAL=1e300)]
    *shuffled_scores, high, low = collect_column(
        with_request_scores(make_request_log(spark, shuffled + extreme), MODEL),
        PROBABILITY_COLUMN,
    )
    assert (len(set(shuffled_scores)), high, low) == (1, 1.0, 0.0)


def test_table_columns_are_aligned_like_request_fields(spark):
    rows = [(1, 2.5, "b_c", "c"), (2, NAN, "B_c", None), (3, INF, None, "c")]
    df = create_small_df(
        spark, rows, "request_id int, `x.y` double, a string, a_b string"
    )
    vectors = collect_column(
        df, to_dense(align_columns(df, ["A", "X.Y", "A_B_c", "A_b_c", "GONE"]), 5)
    )
    assert vectors == [[0, 2.5, 1, 1, 0], [0, 0, 1, 0, 0], [0, 0, 1, 0, 0]]


def test_top_reasons_are_largest_positive_contributions(spark):
    low_risk = {
        "AMT_CREDIT": 1,
        "AMT_ANNUITY": 1,
        "DAYS_EMPLOYED": -3000,
        "NAME_CONTRACT_TYPE": "x",
    }
    bodies = [
        body(AMT_INCOME_TOTAL=0),
        body(**low_risk | {"AMT_ANNUITY": 30000}),
        body(["CNT_CHILDREN"], **low_risk),
    ]
    reasons = MODEL.top_reasons(align_fields(MODEL.features), 3)
    actual = collect_column(
        get_valid_requests(make_request_log(spark, bodies)), reasons
    )
    assert [list(map(tuple, row)) for row in actual] == [
        [
            ("AMT_INCOME_TOTAL", 0, 1.0),
            ("NAME_CONTRACT_TYPE_Term loan", 1, 0.3),
            ("AMT_CREDIT", 600000, 0.25),
        ],
        [("AMT_ANNUITY", 30000, 0.1), ("CNT_CHILDREN", 2, 0.1)],
        [],
    ]


def test_valid_requests_are_typed_and_retain_extra_fields(spark):
    (row,) = to_typed_requests(
        get_valid_requests(
            make_request_log(spark, [body(DAYS_EMPLOYED="-3.0", SHOP="7")])
        )
    ).collect()
    assert (row.amt_credit, row.days_employed, row.name_contract_type) == (
        600000.0,
        -3,
        "Term loan",
    )
    assert (row.extra_numbers, row.extra_texts) == (
        {"CNT_CHILDREN": 2.0},
        {"SHOP": "7"},
    )


def test_scoring_parses_json_once_without_shuffle_or_python_udfs(spark, tiny_dir):
    plan = get_physical_plan(
        get_valid_requests(read_table(spark, tiny_dir, "score_requests")).select(
            MODEL.score_request()
        )
    )
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_model_artifacts_round_trip_and_must_match_manifest(spark, folder):
    artifacts.write_linear_model(spark, MODEL, folder)
    assert artifacts.read_linear_model(spark, folder) == MODEL
    mismatched_scaler = replace(
        MODEL.scaler, features=(*MODEL.features[:-1], "cnt_children")
    )
    artifacts.write_scaler(spark, mismatched_scaler, folder)
    with pytest.raises(
        ValueError, match="model_scaler and model_manifest differ.*cnt_children"
    ):
        score_requests(spark, f"{folder}/never_read", folder, f"{folder}/out")
    artifacts.write_manifest(spark, mismatched_scaler.features, folder)
    with pytest.raises(ValueError, match="model_weights and model_manifest differ"):
        artifacts.read_linear_model(spark, folder)


@pytest.mark.parametrize("command", ["score", "stream"])
@pytest.mark.parametrize("request_format", ["json-lines", "json-log"])
def test_cli_scores_json_files(spark, tmp_path, command, request_format):
    lines = [body(SK_ID_CURR=7), body(SK_ID_CURR=7), body(AMT_CREDIT=None)]
    if request_format == "json-log":
        timestamp = "2025-04-01T10:00:00"
        lines = [
            json.dumps({"request_id": i, "requested_at": timestamp, "body": x})
            for i, x in enumerate(lines)
        ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "requests.jsonl").write_text("\n".join([*lines, "", "{cut off"]))
    artifacts.write_linear_model(spark, MODEL, f"{tmp_path}/model")
    path_args = [
        f"--requests={tmp_path}/in",
        f"--model={tmp_path}/model",
        f"--output={tmp_path}/out",
    ]
    main([command, f"--format={request_format}", *path_args])

    def read_output(name):
        files = (tmp_path / "out" / name).rglob("*.json")
        return [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]

    assert [row[PROBABILITY_COLUMN] for row in read_output("scores")] == pytest.approx(
        [logistic(-0.55)] * 2
    )
    assert {row["body"]: row["errors"] for row in read_output("quarantine")} == {
        body(AMT_CREDIT=None): ["AMT_CREDIT"],
        "{cut off": ["BODY"],
    }
    if request_format == "json-lines":
        output_rows = read_output("scores") + read_output("quarantine")
        assert all(
            row["source_file"].endswith("/in/requests.jsonl") for row in output_rows
        )
        assert [row["sk_id_curr"] for row in read_output("scores")] == [7, 7]


def test_each_line_gets_result_with_correct_line_number_across_file_splits(
    spark, tmp_path
):
    score = pytest.approx(logistic(-0.55))
    expected_ids = {
        7: 7,
        8.0: 8,
        2**63 - 1: 2**63 - 1,
        2**63: None,
        7.5: None,
        "7": None,
        True: None,
    }
    cases = [
        (body(SK_ID_CURR=raw_id), (parsed_id, [], score))
        for raw_id, parsed_id in expected_ids.items()
    ]
    cases += [
        (body() + "\r", (None, [], score)),
        (body(SK_ID_CURR=3, AMT_CREDIT=None), (3, ["AMT_CREDIT"], None)),
    ]
    cases += [(line, (None, ["BODY"], None)) for line in ('{"SK_ID_CURR": 3', " ", "")]
    (tmp_path / "in" / "branch").mkdir(parents=True)
    files = {"a b+c.jsonl": cases * 40, "branch/d.jsonl": cases[:2]}
    for name, lines in files.items():
        (tmp_path / "in" / name).write_bytes(
            "".join(f"{line}\n" for line, _ in lines).encode()
        )
    artifacts.write_linear_model(spark, MODEL, f"{tmp_path}/model")
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        main(
            [
                "answer",
                f"--requests={tmp_path}/in",
                f"--model={tmp_path}/model",
                f"--output={tmp_path}/out",
            ]
        )
        results_df = score_request_files(
            spark, f"{tmp_path}/in", f"{tmp_path}/model", f"{tmp_path}/out"
        )
    assert sorted(map(tuple, results_df.collect())) == [
        (name.split("/")[-1], line_no, *expected)
        for name, lines in files.items()
        for line_no, (_, expected) in enumerate(lines, 1)
    ]
    quarantined = spark.read.json(f"{tmp_path}/out/quarantine").collect()
    assert len(quarantined) == 160
    assert all(
        row.body == files[row.source_file][row.line_no - 1][0] for row in quarantined
    )


def test_review_queue_is_partitioned_by_day(spark, tiny_dir, tmp_path):
    days = {
        row.request_day
        for row in daily_review_queue(spark, tiny_dir, str(tmp_path)).collect()
    }
    partition_dirs = {
        path.name
        for path in (tmp_path / "review_queue.parquet").iterdir()
        if path.is_dir()
    }
    assert partition_dirs == {f"request_day={day}" for day in days}
