"""Format conversations into token-limited training windows using native Spark expressions.

The chat template for a turn is ``<s>role<sep>text</s>``. A control string inside a role or text is escaped by
inserting a backslash after its first character. If backslashes are already there, one more is added, so
escaping is reversible.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    first,
    floor,
    greatest,
    lag,
    lead,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_replace,
    reverse,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from riskloom.llm.expressions import let, prefix_scan, text_or_empty

BEGIN, SEPARATOR, END = "<s>", "<sep>", "</s>"
# The template's delimiters, plus the instruction tags that many tokenizers also treat as special tokens.
CONTROL_STRINGS = (BEGIN, SEPARATOR, END, "[INST]", "[/INST]")
# Per-turn token overhead: three delimiters and the role.
TEMPLATE_TOKENS = 4
SYSTEM, ASSISTANT = "system", "assistant"


@dataclass(frozen=True)
class WindowBudget:
    """Limits on the ``tokens`` per window and on the history repeated from the previous span.

    A new window also starts at every turn number that is a multiple of ``block_turns``. This distributes
    very long conversations across tasks to avoid skew.
    """

    tokens: int = 1024
    history_tokens: int = 256
    history_turns: int = 4
    block_turns: int = 1024


def _control_pattern(suffix_pattern: str) -> str:
    """Build a regex that captures a control string's first character as group 1, followed by ``suffix_pattern``."""
    first_chars = "|".join(
        rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})"
        for token in CONTROL_STRINGS
    )
    return f"({first_chars}){suffix_pattern}"


def escape(text: Column) -> Column:
    return regexp_replace(text, _control_pattern(""), r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, _control_pattern(r"\\"), "$1")


def estimate_tokens(text: Column) -> Column:
    """Estimate the subword token count: one per four Latin letters, three digits or other non-space character."""
    return regexp_count(text, lit(r"[A-Za-z]{1,4}|[0-9]{1,3}|\S"))


def format_windows(
    turns_df: DataFrame,
    budget: WindowBudget = WindowBudget(),
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per training window.

    Each conversation is split into spans of whole turns by cumulative token count. A window contains the
    initial system turn, the tail of the previous span as history, and its own span. Output columns:

    - ``conv_id`` and ``position``, the sort key of the windows within a conversation;
    - ``text`` and its token count, ``tokens``;
    - ``repeated_turns``, the number of leading turns already included in an earlier window;
    - ``loss_spans``, the code point ranges (``start``, exclusive ``end``) of the non-repeated assistant
      texts, so that each is a training target exactly once;
    - ``over_budget``, true if a single turn plus the system turn exceeds the budget. Turns are never
      truncated or dropped.

    A null role or text is treated as empty, rows with a null ``conv_id`` form one conversation, and rows with
    a null ``turn`` sort first, in separate windows. Rows with duplicate turn numbers are all kept, ordered by
    role and text. Other columns are ignored.
    """
    normalized_df = turns_df.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )

    def build_message(role: Column, text: Column) -> Column:
        tokens = count_tokens(escape(text)).cast("long") + TEMPLATE_TOKENS
        return struct(role.alias("role"), text.alias("text"), tokens.alias("tokens"))

    blocks_df = _assign_turn_blocks(normalized_df, budget).join(
        _get_system_turns(normalized_df, budget, build_message), "block", "left"
    )
    spans_df = _group_into_spans(
        blocks_df.withColumn("message", build_message(col("role"), col("text"))), budget
    )
    return _render_windows(_prepend_context(spans_df, budget), budget)


def _block_key(budget: WindowBudget, offset: Column | int = 0) -> Column:
    return struct(
        "conv_id", (floor(col("turn") / budget.block_turns) + offset).alias("number")
    ).alias("block")


def _assign_turn_blocks(turns_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign turns to blocks, copying each block's last turns into the next block as history (flagged ``lent``)."""
    is_block_tail = (
        pmod("turn", lit(budget.block_turns))
        >= budget.block_turns - budget.history_turns
    )
    history_flags = when(
        is_block_tail & (col("role") != SYSTEM), lit([False, True])
    ).otherwise(lit([False]))
    exploded_df = turns_df.withColumn("lent", explode(history_flags))
    return exploded_df.select(
        _block_key(budget, col("lent").cast("int")), "lent", "turn", "role", "text"
    )


def _get_system_turns(
    turns_df: DataFrame,
    budget: WindowBudget,
    build_message: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return, per block, the conversation's initial system turn and whether the block contains it.

    Conversations that do not start with a system turn are omitted.
    """
    system_text = when(col("role") == SYSTEM, col("text")).alias("text")
    block_heads_df = turns_df.groupBy(_block_key(budget)).agg(
        F.min(struct("turn", "role", system_text)).alias("head")
    )
    window_spec = Window.partitionBy("block.conv_id").orderBy("block.number")
    first_turns_df = block_heads_df.select(
        "block",
        first("head").over(window_spec).alias("opening"),
        (row_number().over(window_spec) == 1).alias("owns_system"),
    )
    system_message = build_message(col("opening.role"), col("opening.text"))
    return first_turns_df.filter(col("opening.role") == SYSTEM).select(
        "block", system_message.alias("system"), "owns_system"
    )


def _group_into_spans(turns_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Group each block's turns into numbered spans that fit in a window.

    Sliding frames cover the cumulative token counts. Each is the size of the budget minus the system turn and
    overlaps the previous one by the history size. A turn is assigned to the first frame that contains its end.
    If it starts before that frame, it gets its own span between two frames. History turns copied from the
    previous block (``lent``) form span -1.
    """
    window_spec = Window.partitionBy("block").orderBy("turn", "role", "text")
    is_system = col("owns_system").eqNullSafe(True) & (
        row_number().over(window_spec) == 1
    )
    cumulative_df = (
        turns_df.withColumn("is_system", is_system)
        .withColumn(
            "tokens",
            when(col("is_system") | col("lent"), 0).otherwise(col("message.tokens")),
        )
        .withColumn(
            "end",
            F.sum("tokens").over(window_spec.rowsBetween(Window.unboundedPreceding, 0)),
        )
    )
    frame_size = greatest(budget.tokens - zeroifnull("system.tokens"), lit(1))
    stride = frame_size - least(lit(budget.history_tokens), floor(frame_size / 2))
    start = col("end") - col("tokens")
    end = col("end")

    def frame_index(token_offset: Column) -> Column:
        return greatest(ceil((token_offset - frame_size) / stride), lit(0))

    span = (
        when(col("lent"), -1)
        .when(start >= frame_index(end) * stride, 2 * frame_index(end))
        .otherwise(2 * frame_index(start) + 1)
    )
    span_turns = collect_list(when(~col("is_system"), struct("turn", "message")))
    return cumulative_df.groupBy("block", span.alias("span")).agg(
        sort_array(span_turns)["message"].alias("own"),
        first("system").alias("system"),
        first("owns_system").alias("owns_system"),
    )


def _total_tokens(messages: Column) -> Column:
    return aggregate(
        messages, lit(0).cast("long"), lambda acc, message: acc + message.tokens
    )


def _prepend_context(spans_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Prepend the system turn and as much history as fits the budget to each span's messages."""
    window_spec = Window.partitionBy("block").orderBy("span")
    lagged_df = spans_df.withColumns(
        {
            "earlier": coalesce(lag("own").over(window_spec), array()),
            "is_last": lead("span").over(window_spec).isNull(),
        }
    )
    # A span containing only the system turn becomes a window only if it is the last span in its block.
    windows_df = lagged_df.filter("span >= 0 AND (size(own) > 0 OR is_last)")
    system_messages = array_compact(array("system"))
    history_budget = least(
        lit(budget.history_tokens),
        budget.tokens - _total_tokens(concat(system_messages, "own")),
    )

    def take_within_budget(latest_first: Column) -> Column:
        return F.filter(
            latest_first,
            lambda _, i: _total_tokens(F.slice(latest_first, 1, i + 1))
            <= history_budget,
        )

    history = reverse(
        let(F.slice(reverse("earlier"), 1, budget.history_turns), take_within_budget)
    )
    is_first_system_use = col("owns_system").eqNullSafe(True) & (
        row_number().over(window_spec) == 1
    )
    return windows_df.withColumn("context", concat(system_messages, history)).select(
        "block.conv_id",
        struct(col("block.number").alias("block"), "span").alias("position"),
        concat("context", "own").alias("messages"),
        (size("context") - is_first_system_use.cast("int")).alias("repeated_turns"),
    )


def _render_windows(windows_df: DataFrame, budget: WindowBudget) -> DataFrame:
    def render_message(message: Column, index: Column) -> Column:
        return struct(
            concat(lit(BEGIN), escape(message.role), lit(SEPARATOR)).alias("head"),
            escape(message.text).alias("body"),
            ((message.role == ASSISTANT) & (index >= col("repeated_turns"))).alias(
                "is_target"
            ),
        )

    def get_loss_span(part: Column, part_end: Column) -> Column:
        end = part_end - len(END)
        return when(
            part.is_target,
            struct((end - length(part.body)).alias("start"), end.alias("end")),
        )

    part_lengths = transform(
        "parts", lambda part: length(part.head) + length(part.body) + len(END)
    )
    rendered_df = windows_df.withColumns(
        {
            "parts": transform("messages", render_message),
            "tokens": _total_tokens("messages"),
        }
    )
    return rendered_df.select(
        "conv_id",
        "position",
        array_join(
            transform("parts", lambda part: concat(part.head, part.body, lit(END))), ""
        ).alias("text"),
        "tokens",
        "repeated_turns",
        array_compact(
            zip_with(
                "parts", prefix_scan(part_lengths, lambda a, b: a + b), get_loss_span
            )
        ).alias("loss_spans"),
        (col("tokens") > budget.tokens).alias("over_budget"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of turns with unescaped ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, SEPARATOR, 1), lit(len(BEGIN) + 1))
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(turn, SEPARATOR, -1)).alias("text"),
        )

    return transform(array_remove(split(text, re.escape(END)), ""), parse_turn)


def extract_target_texts(text: Column, loss_spans: Column) -> Column:
    """Extract and unescape the substrings covered by ``loss_spans``."""
    return transform(
        loss_spans,
        lambda span: unescape(substr(text, span.start + 1, span.end - span.start)),
    )
