"""Tests for multiline CSV parsing against ``csv.reader``. The malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import values
from tests.odd_tables import make_zip
from tests.test_files import write_file
from tests.test_scale import get_physical_plan
from tillbook import workspace
from tillbook.plans.intake import landed
from tillbook.plans.intake.imports import read_csv_folder
from tillbook.sources.csv_lines import parse_cells, parse_positional
from tillbook.sources.exports import CSV_FILES
from tillbook.sources.files import scan_text
from tillbook.sources.records import TextLines


def reference_records(text: str) -> tuple[list[tuple], int | None]:
    """Return ``(start_line, cells)`` records and the start line of any unterminated record."""
    reader = csv.reader(io.StringIO(f"{text}\nEND", newline="\n"))
    records = []
    start_line = 1
    for cells in reader:
        records.append((start_line, cells))
        start_line = reader.line_num + 1
    *complete_records, (last_start_line, last_cells) = records
    return [record for record in complete_records if record[1]], (
        None if last_cells == ["END"] else last_start_line
    )


@pytest.mark.parametrize(
    "split_bytes, block_rows", [(150, 1), (400, 7), (1 << 20, 1000)]
)
def test_records_match_csv_reader_regardless_of_input_splits(
    spark, configure, tmp_path, split_bytes, block_rows
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    configure({"spark.sql.files.maxPartitionNum": 8})
    rng = random.Random(block_rows)
    tokens = ['"', '""', ',"', '",', ",", "é ", "\n", "\r\n"]
    files = {f"{n}.csv": "".join(rng.choices(tokens, k=n * n)) for n in range(1, 25)}
    files["plain.csv"] = 'a,"b, c"\n\n5" nail,d\n'
    for name, text in files.items():
        write_file(tmp_path, name, text.encode())
    records_df = scan_text(spark, str(tmp_path), CSV_FILES).records(0, block_rows)
    rows, malformed = map(values, parse_positional(records_df))
    assert malformed and any("\r\n" in cell for row in rows for cell in row[2])
    for name, text in files.items():
        expected, unclosed_start_line = reference_records(text)
        assert [row[1:] for row in rows if row[0] == name] == expected
        quarantined = [row[1:3] for row in malformed if row[0] == name]
        assert (quarantined[0][0] if quarantined else None) == unclosed_start_line
        if unclosed_start_line:
            remaining_lines = (
                text.removesuffix("\n")
                .replace("\r", "")
                .split("\n")[unclosed_start_line - 1 :]
            )
            assert "\n".join(chunk for _, chunk in quarantined).replace(
                "\r", ""
            ) == "\n".join(remaining_lines)


def test_unclosed_quote_does_not_collapse_large_file_into_one_partition(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    write_file(tmp_path, "long.csv", b'a\n"' + b"a line\n" * 20_000)
    records_df = scan_text(spark, str(tmp_path), CSV_FILES).records(0, block_rows=100)
    chunks = values(
        records_df.filter("open_from = 2"),
        F.spark_partition_id(),
        F.length("line_text"),
    )
    partition_ids, sizes = zip(*chunks)
    assert len(chunks) == 200 and max(sizes) == 700 and len(set(partition_ids)) > 4


def test_files_without_open_quotes_add_no_shuffle(spark, tmp_path):
    write_file(tmp_path, "plain.csv", b'a,"b, c"\n')
    text_lines = scan_text(spark, str(tmp_path), CSV_FILES)
    assert get_physical_plan(text_lines.records()).count(
        "Exchange"
    ) == get_physical_plan(text_lines.lines).count("Exchange")


def test_csv_with_header_numbers_records_and_quarantines_malformed_ones(
    spark, tmp_path
):
    write_file(
        tmp_path, "in/a/b.csv", b'"title\nB,"A\n1"\n1,"x\r\n\ny"\n\n2\n,z\n3,"cut\noff'
    )
    records_df = read_csv_folder(
        spark, f"{tmp_path}/in", str(tmp_path), 3, 1, header=["A 1", "b"]
    )
    assert values(records_df.drop("source_file")) == [
        (1, 4, ["x\r\n\ny", "1", None], "ok"),
        (2, 8, None, "cell_count"),
        (3, 9, ["z", None, None], "ok"),
        (4, 10, None, "unclosed_quote"),
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/records")
    expected = [("a/b.csv", 8, "2"), ("a/b.csv", 10, '3,"cut\noff')]
    assert values(quarantined_df, "source_file", "row_pos", "line_text") == expected


@pytest.fixture
def steps(monkeypatch):
    """Capture the DataFrames materialized to scratch space during the test."""
    materialized_dfs = []
    original_store = workspace._store

    def capture_and_store(df, *args, **kwargs):
        materialized_dfs.append(df)
        return original_store(df, *args, **kwargs)

    monkeypatch.setattr(workspace, "_store", capture_and_store)
    return materialized_dfs


def test_multiline_records_are_assembled_once(spark, tmp_path, steps):
    write_file(tmp_path, "in/a.csv", b'1,"x\ny"\n2,z\n3,"cut\noff')
    records_df = read_csv_folder(spark, f"{tmp_path}/in", str(tmp_path), 2)
    assert (
        sum(
            get_physical_plan(df).count("functions=[collect_list")
            for df in [*steps, records_df]
        )
        == 1
    )


def test_materialized_lines_are_scanned_only_for_counting_and_assembly(
    spark, tmp_path, steps
):
    write_file(tmp_path, "a.csv", b'1,"x\ny"\n2,z\n')
    records_df = scan_text(spark, str(tmp_path), CSV_FILES).records()
    assert sum("/text-" in "".join(df.inputFiles()) for df in [*steps, records_df]) == 2


@pytest.mark.parametrize("is_united", [False, True])
def test_unclosed_quote_in_skipped_title_does_not_merge_lines(
    spark, tmp_path, is_united
):
    write_file(tmp_path, "in/title.csv", b'"title\na\nb\n')
    write_file(tmp_path, "in/both.csv", b'"title\n"a\nb"\n')
    write_file(tmp_path, "in/short.csv", b'"title')
    text_lines = scan_text(spark, f"{tmp_path}/in", CSV_FILES)
    text_lines = (
        text_lines.union(TextLines(text_lines.cut.limit(0), False))
        if is_united
        else text_lines
    )
    assert values(
        text_lines.records(1), "source_file", "row_pos", "line_text", "open_from"
    ) == [
        ("both.csv", 2, '"a\nb"', None),
        ("title.csv", 2, "a", None),
        ("title.csv", 3, "b", None),
    ]


@pytest.mark.parametrize("width, header", [(None, None), (3, None), (None, ["a", "b"])])
def test_records_are_split_into_cells_once(spark, tmp_path, width, header):
    write_file(tmp_path, "in/a.csv", b"a,b\n1,2\n")
    records_df = scan_text(spark, f"{tmp_path}/in", CSV_FILES).records()
    parsed_df = parse_cells(
        workspace.materialize(records_df, "records"), width, 0, header
    ).rows
    assert get_physical_plan(parsed_df).count("split(line_text") == 1
    assert header or "split(" not in get_physical_plan(
        parsed_df.select("source_file", "row_pos")
    )


@pytest.mark.parametrize("width", [None, 1, 3])
def test_blank_duplicate_and_ragged_records_are_all_numbered(spark, tmp_path, width):
    write_file(tmp_path, "in/a.csv", b',\n,\n\n"",a,"b\r\nc",d\ne\n"cut\noff')
    write_file(tmp_path, "in/empty.csv", b"")
    write_file(tmp_path, "in/plain.csv", b"e\n")
    records_df = read_csv_folder(spark, f"{tmp_path}/in", str(tmp_path), width)

    def make_valid_record(*cells: str | None) -> tuple:
        return [*cells, None, None][: width or len(cells)], "ok"

    assert values(records_df) == [
        ("a.csv", 1, 1, *make_valid_record(None, None)),
        ("a.csv", 2, 2, *make_valid_record(None, None)),
        ("a.csv", 3, 4, *make_valid_record(None, "a", "b\r\nc", "d")),
        ("a.csv", 4, 6, *make_valid_record("e")),
        ("a.csv", 5, 7, None, "unclosed_quote"),
        ("plain.csv", 1, 1, *make_valid_record("e")),
    ]


def test_landing_zone_scans_support_multiline_cells(spark, no_data, tmp_path):
    report_csv = b"\n" * 5 + b'CustomerName,Amount\r\n"Bela\r\nRetail",5\r\nBo,6\r\n'
    write_file(tmp_path, "in/s/history/WS_May_2023_Detail.csv", report_csv)
    write_file(
        tmp_path, "in/s/dump/salesdetailmonthly_20230601.zip", make_zip(dump=report_csv)
    )
    write_file(
        tmp_path, "in/s/ledgers/june.csv", b'1-Jun-23,"Eko\nTraders"\n,Soap_5\n,"cut'
    )
    dirs = {"landing_dir": f"{tmp_path}/in", "output_dir": str(tmp_path)}
    for scan in (landed.scan_report_csv, landed.scan_zipped_dumps):
        rows = values(scan(spark, no_data, **dirs), "row_pos", "customername", "amount")
        assert rows == [(7, "Bela\r\nRetail", 5), (9, "Bo", 6)]
    ledger_df = landed.scan_ledger_csv(spark, no_data, width=2, **dirs).drop(
        "source_file"
    )
    assert values(ledger_df) == [(1, "1-Jun-23", "Eko\nTraders"), (3, None, "Soap_5")]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/ledger_lines")
    assert values(quarantined_df) == [
        ("s/ledgers/june.csv", 4, ',"cut', "unclosed_quote")
    ]
