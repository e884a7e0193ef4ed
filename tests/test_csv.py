"""Tests for header-based CSV ingestion. All file contents are synthetic, and some are deliberately malformed."""

import csv
import gzip
import io
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from riskloom.functions import csv_fields
from riskloom.operators import joins
from riskloom.operators.frames import create_small_df
from riskloom.schemas import BUREAU, TABLE_SCHEMAS
from riskloom.session import overridden
from riskloom.sources import csv_files, quoted_lines
from riskloom.sources.tables import read_loan_tables, read_table
from tests.support import INF, get_physical_plan, collect_sorted


def deliveries(spark, *files):
    rows = [
        (file_id, table_name, content)
        for file_id, (table_name, content) in enumerate(files)
    ]
    return create_small_df(
        spark, rows, "file_id long, table_name string, content string"
    )


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('ab ,"\\é工\t', k=rng.randrange(5)))
            for _ in range(rng.randrange(2, 6))
        ]
        for _ in range(500)
    ] + [['say "no", ' * 20_000, ""]]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    lines_df = create_small_df(
        spark, enumerate(buffer.getvalue().splitlines()), "no int, line string"
    )
    assert collect_sorted(
        lines_df.select("no", csv_fields.split_fields(col("line")))
    ) == list(enumerate(records))


def test_is_castable_validates_values_by_type(spark):
    cases = {
        "int": (
            ["3", "-3.0", "+7", "1e3", "2147483647"],
            ["3.5", "2147483648", "inf", " 3", "1e-30", "x"],
        ),
        "bigint": (
            ["9223372036854775807", "-9223372036854775808.0"],
            ["9223372036854775808", "1e30"],
        ),
        "double": (
            ["1.", ".5", "-1E-3", "inf", "-inf"],
            ["1,5", "1d", "0x10", "Infinity", "1 ", "."],
        ),
    }
    rows = [
        (data_type, value, castable)
        for data_type, (valid, invalid) in cases.items()
        for values, castable in ((valid, True), (invalid, False))
        for value in values
    ]
    df = create_small_df(spark, rows, "type string, value string, fits boolean")
    assert collect_sorted(
        df.select("type", "value", csv_fields.is_castable(df.value, df.type))
    ) == sorted(rows)


@pytest.mark.parametrize("bundle_lines", [csv_files.LINES_PER_BUNDLE, 2])
def test_maps_fields_by_header_and_rejects_invalid_records_with_reason(
    spark, monkeypatch, bundle_lines
):
    monkeypatch.setattr(csv_files, "LINES_PER_BUNDLE", bundle_lines)
    files_df = deliveries(
        spark,
        (
            BUREAU,
            '\r\nCREDIT_STATUS,EXTRA,SK_ID_CURR\r\n" a""b,c",x,9007199254740993\r\n\r\n"NA",x,2.0\r\nXNA',
        ),
        (
            BUREAU,
            "SK_ID_CURR,AMT_CREDIT_SUM\n3,-inf\n3,-inf\n4,1.#IND\n5,1,\n6.5,soon\n",
        ),
        (BUREAU, "SK_ID_CURR\n"),
        (BUREAU, ""),
        ("ledger", "A\n1"),
    )
    validated_df = csv_files.validate_records(
        csv_files.parse_delivery_records(files_df)
    )
    accepted_df = csv_files.get_accepted_rows(validated_df, BUREAU)
    assert accepted_df.dtypes == list(TABLE_SCHEMAS[BUREAU].items())
    assert collect_sorted(
        accepted_df.select("sk_id_curr", "amt_credit_sum", "credit_status")
    ) == [
        (None, None, "XNA"),
        (2, None, None),
        (3, -INF, None),
        (3, -INF, None),
        (4, None, None),
        (9007199254740993, None, ' a"b,c'),
    ]
    assert collect_sorted(csv_files.get_rejected_records(validated_df)) == [
        (BUREAU, 1, "5,1,", "more fields than the header"),
        (BUREAU, 1, "6.5,soon", "unfit value in SK_ID_CURR, AMT_CREDIT_SUM"),
        ("ledger", 4, "1", "unknown table"),
    ]


def test_logs_rejected_records_and_raises_on_ambiguous_table_path(
    spark, tmp_path, caplog
):
    (tmp_path / "bureau.csv").write_text("SK_ID_CURR\n1\nsoon\n")
    assert collect_sorted(read_loan_tables(spark, str(tmp_path), [BUREAU])[BUREAU]) == [
        (1,)
    ]
    assert "1 unusable records" in caplog.text
    (tmp_path / "bureau").mkdir()
    with pytest.raises(ValueError, match="could be the table bureau"):
        read_loan_tables(spark, str(tmp_path), [BUREAU])


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_reads_all_records_from_split_and_compressed_files(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    body = "".join(f'{row_id},{row_id / 2},"a, \\""b"" "\n' for row_id in range(3000))
    (tmp_path / "large file.csv").write_text("\N{BYTE ORDER MARK}Id,Half,Note\n" + body)
    (tmp_path / "small.csv.gz").write_bytes(
        gzip.compress(b"\nNOTE,ID\n#1,3000\nx,bad\n")
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        df, rejected_df = csv_files.read_csv(spark, str(tmp_path), {"id": "int"})
        assert dict(df.dtypes) == {"id": "int", "half": "double", "note": "string"}
        expected = [(row_id, row_id / 2, 'a, \\"b" ') for row_id in range(3000)] + [
            (3000, None, "#1")
        ]
        assert collect_sorted(df.select("id", "half", "note")) == expected
        assert collect_sorted(rejected_df.select("line", "reason")) == [
            ("x,bad", "unfit value in ID")
        ]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_preserves_quoted_newlines_across_splits_without_rescanning_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(quoted_lines, "LINES_PER_CHUNK", 7)
    rng = random.Random(2)
    tokens = ['"', ",", "\n", "\r\n", "\\", "é"]
    notes = [
        "x" + "".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(1500)
    ]
    notes.append("long\n" * 2000)
    escaped = (note.replace('"', '""') for note in notes)
    content = "ID,NOTE,HEIGHT\r\n" + "".join(
        f'{row_id},"{note}",6"\r\n' for row_id, note in enumerate(escaped)
    )
    (tmp_path / "notes.csv").write_bytes(content.encode())
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        df, rejected_df = csv_files.read_csv(
            spark, str(tmp_path), {"id": "int", "note": "string", "height": "string"}
        )
    assert (
        collect_sorted(df)
        == [(row_id, note, '6"') for row_id, note in enumerate(notes)]
        and rejected_df.isEmpty()
    )
    assert "FileScan text" not in get_physical_plan(df) + get_physical_plan(rejected_df)
