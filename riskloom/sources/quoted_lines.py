"""Merge the lines of CSV records whose quoted fields contain newlines, without reading a file in a single task.

Each line is a state transition: ``opens`` is whether the line ends inside quotes when it starts outside,
and ``stays`` is whether it does so when it starts inside. Composing the transitions, first over the lines
of each chunk and then over the chunks of each file, gives the actual quote state of every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    last,
    lit,
    max_by,
    sort_array,
    struct,
)

from riskloom.functions.csv_fields import has_unclosed_quote

LINES_PER_CHUNK = 1 << 16


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge materialized lines into records with the same columns, where ``opens`` flags an unclosed quote.

    An unclosed quote consumes the rest of its file. That text is emitted as one row per chunk to bound memory use.
    """
    chunked = lines.withColumns(
        {
            "chunk": expr(f"struct(block, serial DIV {LINES_PER_CHUNK})"),
            "stays": has_unclosed_quote(concat(lit('"'), "line")),
        }
    )
    chunk_window = Window.partitionBy("file", "chunk").orderBy("serial")
    file_window = Window.partitionBy("file").orderBy("chunk")
    line_transitions = _compose_state_transitions(chunked, chunk_window)
    chunk_summaries = line_transitions.groupBy("file", "chunk").agg(
        *(max_by(state, "serial").alias(state) for state in ("opens", "stays")),
        *(
            count_if(~col(state)).alias(f"ends_by_{state}")
            for state in ("opens", "stays")
        ),
    )
    num_record_ends = expr("if(starts_inside, ends_by_stays, ends_by_opens)")
    chunk_states = (
        _compose_state_transitions(chunk_summaries, file_window)
        .withColumn("starts_inside", lag("opens", 1, False).over(file_window))
        .select(
            "file",
            "chunk",
            "starts_inside",
            (F.sum(num_record_ends).over(file_window) - num_record_ends).alias(
                "records_before"
            ),
            F.sum(num_record_ends)
            .over(Window.partitionBy("file"))
            .alias("closed_records"),
        )
    )
    is_record_end = expr("int(NOT if(starts_inside, stays, opens))")
    record_no = (
        col("records_before") + F.sum(is_record_end).over(chunk_window) - is_record_end
    )
    return (
        line_transitions.join(chunk_states, ["file", "chunk"])
        .withColumn("record_no", record_no)
        .groupBy(
            "table_name",
            "file",
            "record_no",
            expr("if(record_no = closed_records, chunk, NULL) AS open_chunk"),
        )
        .agg(sort_array(collect_list(struct("block", "serial", "line"))).alias("parts"))
        .selectExpr(
            "table_name",
            "file",
            "parts[0].block AS block",
            "parts[0].serial AS serial",
            "array_join(parts.line, char(10)) AS line",
            "open_chunk IS NOT NULL AS opens",
        )
    )


def _compose_state_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's transition with the composition of all transitions up to and including that row.

    A transition preserves, flips or sets the state, so the result is the last value set, toggled once per later flip.
    """
    with_parity = transitions.withColumn(
        "flipped", expr("count_if(opens AND NOT stays)").over(window) % 2 == 1
    )
    last_set = last(
        expr("if(opens = stays, opens != flipped, NULL)"), ignorenulls=True
    ).over(window)
    initial_states = {"opens": False, "stays": True}
    return with_parity.withColumns(
        {
            state: coalesce(last_set, lit(initial)) != col("flipped")
            for state, initial in initial_states.items()
        }
    )
