"""Round-trip tests for chat windowing. All conversations are synthetic."""

import random
from collections import defaultdict

from pyspark.sql.functions import col, lit, regexp_count

from riskloom.llm.chat import (
    CONTROL_STRINGS,
    WindowBudget,
    escape,
    format_windows,
    parse_turns,
    extract_target_texts,
    unescape,
)
from tests.llm.samples import random_texts
from tests.support import get_physical_plan

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    *CONTROL_STRINGS,
    "<",
    "[",
    "\\",
    "/s>",
    "INST]",
    "sep>",
    " ",
    "\n",
    "é😀",
    "$1",
]


def count_words(text):
    return regexp_count(text, lit(r"\S+"))


def windows_by_conversation(turns, budget):
    windows = format_windows(turns, budget, count_words).withColumns(
        {
            "turns": parse_turns(col("text")),
            "targets": extract_target_texts(col("text"), col("loss_spans")),
        }
    )
    windows_by_id = defaultdict(list)
    for window in windows.orderBy("position").collect():
        windows_by_id[window.conv_id].append(window)
    return windows_by_id


def test_escape_removes_control_strings_and_round_trips(frame):
    escaped = frame(enumerate(random_texts(2000, ADVERSARIAL_FRAGMENTS, 8))).withColumn(
        "escaped", escape(col("text"))
    )
    for row in escaped.withColumn("restored", unescape(col("escaped"))).collect():
        assert row.restored == row.text and not any(
            control in row.escaped for control in CONTROL_STRINGS
        )


def test_later_window_retains_system_turn_and_masks_history(frame):
    texts = ["rules", "q1", "a1", "q2", "a2"]
    roles = ["system", "user", "assistant", "user", "assistant"]
    turns = frame(
        [(1, turn_no, *turn) for turn_no, turn in enumerate(zip(roles, texts))],
        TURN_SCHEMA,
    )
    first, second = windows_by_conversation(
        turns, WindowBudget(tokens=24, history_tokens=9)
    )[1]
    assert (
        first.text
        == "<s>system<sep>rules</s><s>user<sep>q1</s><s>assistant<sep>a1</s><s>user<sep>q2</s>"
    )
    assert (
        second.text
        == "<s>system<sep>rules</s><s>user<sep>q2</s><s>assistant<sep>a2</s>"
    )
    assert [(w.tokens, w.repeated_turns, w.targets) for w in (first, second)] == [
        (20, 0, ["a1"]),
        (15, 2, ["a2"]),
    ]


def test_windows_respect_budget_and_cover_each_turn_and_target_once(
    frame, like_a_cluster
):
    rng, expected = random.Random(3), {}
    for conv_id in range(60):
        roles = ["system"] * (conv_id % 2) + ["user", "assistant"] * rng.choice(
            [0, 1, 2, 9, 150]
        )
        sizes = rng.choices([0, 1, 3, 8, 30, 90], [2, 4, 4, 4, 2, 1], k=len(roles))
        expected[conv_id] = [
            (role, " ".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=size)))
            for role, size in zip(roles, sizes)
        ]
    rows = [
        (conv_id, turn_no, *turn)
        for conv_id, turns in expected.items()
        for turn_no, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    actual = windows_by_conversation(
        frame(rows, TURN_SCHEMA),
        WindowBudget(60, history_tokens=20, history_turns=2, block_turns=16),
    )

    masked_repeats = history_across_blocks = 0
    for conv_id, turns in expected.items():
        seen_turns = []
        system_turns = turns[: conv_id % 2]
        for window in actual[conv_id]:
            window_turns = list(map(tuple, window.turns))
            history = window_turns[len(system_turns) : window.repeated_turns]
            assert (
                window_turns[: len(system_turns)] == system_turns
                and history == seen_turns[len(seen_turns) - len(history) :]
            )
            assert (
                len(history) <= 2
                and sum(len(text.split()) + 4 for _, text in history) <= 20
            )
            assert window.tokens == sum(
                len(text.split()) + 4 for _, text in window_turns
            )
            assert window.over_budget == (window.tokens > 60)
            assert not window.over_budget or len(window_turns) <= len(system_turns) + 1
            masked_repeats += any(role == "assistant" for role, _ in history)
            history_across_blocks += bool(history) and len(seen_turns) % 16 == 0
            seen_turns += window_turns[window.repeated_turns :]
        assert seen_turns == turns
        targets = [text for window in actual[conv_id] for text in window.targets]
        assert targets == [text for role, text in turns if role == "assistant"]
    assert masked_repeats and history_across_blocks


def test_handles_nulls_duplicates_long_texts_and_column_name_collisions(frame):
    long_text = "word " * 100_000
    rows = [
        (None, 0, None, None),
        (None, None, "user", "first"),
        (1, 0, "assistant", long_text),
    ]
    rows += [(2, 5, "assistant", text) for text in "bba"]
    turns = frame(rows, TURN_SCHEMA).withColumns({"block": lit(1), "tokens": lit("x")})
    actual = windows_by_conversation(turns, WindowBudget())
    assert [window.text for window in actual[None]] == [
        "<s>user<sep>first</s>",
        "<s><sep></s>",
    ]
    assert [(window.targets, window.over_budget) for window in actual[1]] == [
        ([long_text], True)
    ]
    assert [window.targets for window in actual[2]] == [["a", "b", "b"]]


def test_empty_input_yields_no_windows_and_plan_has_no_python_udfs(frame):
    assert format_windows(frame([], TURN_SCHEMA)).count() == 0
    assert "Python" not in get_physical_plan(
        format_windows(frame([(1, 0, "user", "hello")], TURN_SCHEMA))
    )
