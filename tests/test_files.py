"""Test file sources and sinks. All corrupt files are synthetic."""

from __future__ import annotations

import itertools
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, files_under, values
from tests.odd_tables import make_zip
from tillbook.plans.inputs import Tables
from tillbook.plans.intake import landed
from tillbook.plans.intake.folders import landing_folder_audit
from tillbook.plans.intake.imports import import_back_office, import_table
from tillbook.schemas import TABLE_SCHEMAS
from tillbook.sinks.files import restore_files
from tillbook.sinks.reports import publish_month, read_published, write_report
from tillbook.sources.archives import unzip
from tillbook.sources.files import FileSet, scan_text
from tillbook.sources.listing import list_files, read_text
from tillbook.sources.tables import read_table


def write_file(root, path, content: bytes):
    (root / path).parent.mkdir(parents=True, exist_ok=True)
    (root / path).write_bytes(content)


@pytest.mark.parametrize("split_bytes", [97, 1 << 20])
def test_line_numbers_are_independent_of_split_size(
    spark, configure, tmp_path, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    lines = ["" if n % 7 == 3 else f"é{n}\rx" * (n % 5 + 1) for n in range(200)] + [
        "last"
    ]
    write_file(tmp_path, "a b/unix.csv", "\n".join(lines).encode())
    write_file(
        tmp_path,
        "a b/windows.csv",
        "".join(f"{line}\r\n" for line in lines).encode("utf-8-sig"),
    )
    write_file(tmp_path, "a b/deeper/other.csv", b"not asked for")
    expected = [
        (f"a b/{name}.csv", position, line)
        for name in ("unix", "windows")
        for position, line in enumerate(lines, 1)
    ]
    assert (
        values(scan_text(spark, str(tmp_path), FileSet("*", "*.csv")).lines) == expected
    )


@pytest.mark.parametrize("block_bytes", [1, 50, 1 << 20])
def test_line_numbers_are_independent_of_decompression_block_size(spark, block_bytes):
    lines = ["" if n % 4 < 2 else "ज़" * n for n in range(60)]
    content = make_zip(
        dump="".join(f"{line}\r\n" for line in lines).encode("utf-8-sig")
    )
    archives_df = spark.createDataFrame(
        [("a.zip", content)], ["file_path", "file_bytes"]
    )
    lines_df = unzip(archives_df, block_bytes).text.lines
    assert values(lines_df, "row_pos", "line_text") == list(enumerate(lines, 1))


def test_corrupt_archives_and_malformed_lines_are_quarantined(spark, no_data, tmp_path):
    valid_zip = make_zip(dump=b"\n" * 5 + b"Store Code,Amount\n1,2.5\n1,2,3\n\n4\n")
    write_file(tmp_path, "in/s/dump/salesdetailmonthly_20230601.zip", valid_zip)
    write_file(tmp_path, "in/s/dump/salesdetailmonthly_20230602.zip", valid_zip[:40])
    valid_df = landed.scan_zipped_dumps(
        spark, no_data, landing_dir=f"{tmp_path}/in", output_dir=str(tmp_path)
    )
    assert values(valid_df, "row_pos", "storecode", "amount") == [(7, 1, 2.5)]
    quarantined_lines_df = spark.read.parquet(f"{tmp_path}/quarantine/dump_lines")
    assert values(quarantined_lines_df, "row_pos", "line_text") == [
        (8, "1,2,3"),
        (10, "4"),
    ]
    quarantined_files_df = spark.read.parquet(f"{tmp_path}/quarantine/dumps")
    assert values(quarantined_files_df, "file_path") == [
        ("s/dump/salesdetailmonthly_20230602.zip",)
    ]


def test_missing_landing_dir_raises(spark, no_data, tmp_path):
    with pytest.raises(FileNotFoundError):
        landed.scan_report_csv(spark, no_data, landing_dir=f"{tmp_path}/lnading")


def test_ledger_scan_applies_width_and_skip(spark, no_data, tmp_path):
    write_file(tmp_path, "s/ledgers/june.csv", b'title\n\n007,"a,b",extra\n,\n')
    ledger_df = landed.scan_ledger_csv(
        spark, no_data, landing_dir=str(tmp_path), width=2, skip=1
    )
    assert values(ledger_df.drop("source_file")) == [(3, "007", "a,b"), (4, None, None)]


def test_large_export_is_written_as_ordered_part_files(
    spark, configure, no_data, tmp_path
):
    def consolidate_and_verify(lines):
        write_file(
            tmp_path,
            "in/s/exports/Credits v1.0.csv",
            "\n".join(["title", *lines]).encode(),
        )
        result_df = landed.consolidate_exports(
            spark,
            no_data,
            landing_dir=f"{tmp_path}/in",
            output_dir=str(tmp_path),
            preamble=1,
        )
        assert values(result_df, "row_pos", "line_text") == list(enumerate(lines, 1))
        part_files = sorted(
            files_under(tmp_path / "exports/site=s/source_stem=Credits v1.0")
        )
        assert "".join(part.read_text() for part in part_files).splitlines() == lines
        return part_files

    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    assert len(consolidate_and_verify([f"line {n * 37 % 101}" for n in range(300)])) > 1
    consolidate_and_verify(["a rerun replaces the output"])


def test_consolidation_and_import_preserve_boms_and_carriage_returns(
    spark, configure, no_data, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    lines = [f"\ufeffline {n}" + "\r" * (n % 3) for n in range(40)]
    for name in "abc":
        write_file(
            tmp_path,
            f"in/s/exports/{name}.csv",
            "\r\n".join(["title", *lines, ""]).encode(),
        )
    result_df = landed.consolidate_exports(
        spark,
        no_data,
        landing_dir=f"{tmp_path}/in",
        output_dir=str(tmp_path),
        preamble=1,
    )
    expected = sorted([*enumerate(lines, 1)] * 3)
    assert values(result_df, "row_pos", "line_text") == expected
    imported_df = import_table(
        Tables(spark, str(tmp_path)), "ledger_rows", f"{tmp_path}/exports"
    )
    assert values(imported_df.selectExpr("row_pos", "cells[0]")) == expected


def test_audits_landing_dir_in_place(spark, no_data, tmp_path):
    header = b"\n" * 5 + b"StoreCode,BillDate,BillSeries,BillNumber\n"
    latest_zip = make_zip(d=header + b"1,2/5/2023,SC,7\n?")
    write_file(tmp_path, "a/dump/salesdetailmonthly_20230601.zip", latest_zip)
    write_file(tmp_path, "a/dump/salesdetailmonthly_20230530.zip", make_zip(d=header))
    write_file(tmp_path, "a/dump/salesdetailmonthly_20230531.zip", b"")
    write_file(tmp_path, "b/_notes.txt", b"hello")
    options = {"landing_dir": str(tmp_path)}
    assert values(
        landing_folder_audit(spark, no_data, **options).drop("file_path", "n_bytes")
    ) == [
        ("a", "detail", "current", 1, 1),
        ("a", "detail", "superseded", 0, 0),
        ("a", "detail", "unreadable", None, None),
        ("b", "stray", "ignored", None, None),
    ]
    statuses = values(
        landed.scan_dated_drop(spark, no_data, **options), "site", "drop_status"
    )
    assert statuses == [
        ("a", "missing"),
        ("a", "ok"),
        ("b", "missing"),
        ("b", "missing"),
    ]
    changes_df = landed.snapshot_changes(spark, no_data, **options)
    assert values(changes_df, "billnumber", "change_kind") == [("7", "added")]


def test_incremental_import_is_idempotent(spark, tmp_path):
    tables = Tables(spark, str(tmp_path))
    for month in (5, 6, 6):
        write_file(tmp_path, f"ledgers/sales_a/{month}.csv", b"a line")
        write_file(tmp_path, "names/item/all.csv", b"%d,Soap" % month)
        ledger_df = import_table(tables, "ledger_rows", f"{tmp_path}/ledgers")
        masters_df = import_table(
            tables, "book_masters", f"{tmp_path}/names", date(2023, month, 1)
        )
    assert values(ledger_df, "source_file") == [("sales_a/5.csv",), ("sales_a/6.csv",)]
    assert values(masters_df, "entry_no", "entry_value") == [(1, "5"), (2, "6")]


@pytest.mark.parametrize(
    "table, files, columns, expected",
    [
        (
            "product_labels",
            {"labels.csv": "MIS Label,ProductCode\nGeneric OTC,7.0\nno code\n"},
            ["row_pos", "productcode", "mislabel"],
            [(2, 7, "Generic OTC")],
        ),
        (
            "batch_stock",
            {"june/stock.csv": "\n" * 5 + "Class,Stock,ItemCost\nShelf,3,1.25"},
            ["productclass", "stock", "itemcost"],
            [("Shelf", 3, 1.25)],
        ),
        (
            "voucher_sheets",
            {
                "a.csv": "\n" * 3
                + "Date,,,Vch No.,Debit\n2023-04-01,,,7,5\n2-Apr-23,,,,"
            },
            ["vch_date", "vch_no", "debit"],
            [(date(2023, 4, 1), "7", 5), (date(2023, 4, 2), None, None)],
        ),
        (
            "ledger_rows",
            {"sales_a/june.csv": '\n1-Jun-23,"Bela, Retail",'},
            ["source_file", "row_pos", "cells"],
            [("sales_a/june.csv", 2, ["1-Jun-23", "Bela, Retail", ""])],
        ),
        (
            "book_masters",
            {
                "item/1.csv": "11,Soap",
                "item/2.csv": "12,Soap\n?",
                "tax_type/1.csv": "Bo,other",
            },
            ["entry_no", "master_kind", "entry_name", "entry_value"],
            [
                (1, "item", "Soap", "11"),
                (2, "item", "Soap", "12"),
                (3, "tax_type", "Bo", "other"),
            ],
        ),
    ],
)
def test_imports_csv_exports_into_input_tables(
    spark, tmp_path, table, files, columns, expected
):
    for path, text in files.items():
        write_file(tmp_path / "csv", path, text.encode())
    import_table(
        Tables(spark, str(tmp_path)), table, f"{tmp_path}/csv", date(2023, 6, 1)
    )
    assert (
        values(read_table(spark, str(tmp_path), table, verify=True), *columns)
        == expected
    )


def test_back_office_import_is_idempotent_and_replaces_corrected_files(spark, tmp_path):
    write_file(tmp_path, "in/names/item/all.csv", b'007,"Soap\n5"\nno name\n')
    write_file(tmp_path, "in/stock/1.csv", b"title\nStock,Class\n3,Shelf\n3,Shelf\n")
    for day, debit in ((1, b"5"), (2, b"6")):
        write_file(
            tmp_path, "in/register/a.csv", b"Debit,Vch No.,\n%b,7,note\n1,2,3,4" % debit
        )
        imported_df = import_back_office(
            spark,
            str(tmp_path),
            f"{tmp_path}/in",
            date(2023, 6, day),
            0,
            stock_preamble=1,
        )
    assert values(
        imported_df, "file_kind", "origin", "row_no", "entry_value", "debit", "stock"
    ) == [
        ("names", "item", 1, "007", None, None),
        ("register", "a.csv", 1, None, 6, None),
        *[("stock", None, None, None, None, 3)] * 2,
    ]
    sheets_df = Tables(spark, str(tmp_path))["voucher_sheets"]
    assert (
        sheets_df.columns == TABLE_SCHEMAS["voucher_sheets"].names
        and sheets_df.first().unnamed_2 == "note"
    )
    for table, file in (("book_masters", "item/all.csv"), ("voucher_sheets", "a.csv")):
        quarantined_lines_df = spark.read.parquet(
            f"{tmp_path}/quarantine/{table}_lines"
        )
        assert values(quarantined_lines_df, "source_file", "row_pos") == [(file, 3)]


def test_report_round_trips_special_characters(spark, tmp_path):
    characters = ["a", " ", ",", '"', "\\", "\n", "\r", "#", "\t", "\0"]
    texts = [
        None,
        *(
            "".join(p)
            for n in range(4)
            for p in itertools.product(characters, repeat=n)
        ),
    ]
    rows = [(text, number, text) for number, text in enumerate(texts)]
    report_df = spark.createDataFrame(rows, "first string, number long, last string")
    assert_same_rows(write_report(report_df, str(tmp_path), "texts"), rows)


def test_publish_overwrites_single_month_partition_only_on_success(spark, tmp_path):
    def publish(report_df, month):
        return publish_month(report_df, str(tmp_path), "ids", date(2023, month, 1))

    def read_published_rows():
        return values(
            read_published(spark, str(tmp_path), "ids", spark.range(0).schema)
        )

    publish(spark.range(1), 4)
    publish(spark.range(5, 8), 5)
    publish(spark.range(9, 10), 5)
    write_report(spark.range(99), str(tmp_path), "ids")
    with pytest.raises(Exception, match="broken report"):
        publish(
            spark.range(3).withColumn(
                "id", F.raise_error("broken report").cast("long")
            ),
            5,
        )
    assert read_published_rows() == [(0, 2023, 4), (9, 2023, 5)]
    assert publish(spark.range(0), 5).isEmpty()
    assert read_published_rows() == [(0, 2023, 4)]


def test_restored_paths_stay_within_root_and_round_trip(spark, tmp_path):
    paths = [
        "s/../../outside",
        "_s/_hidden.csv",
        "s/.hidden",
        "s/at 10:30.csv",
        "s/[1]{a}*%20+",
    ]
    files = [(path, path.encode()) for path in paths]
    root = f"{tmp_path}/landing"
    restored = restore_files(
        spark.createDataFrame(files, ["file_path", "file_bytes"]), root
    )
    assert [child.name for child in tmp_path.iterdir()] == ["landing"]
    scanned = scan_text(spark, root, FileSet("*", nested=True))
    for text in (scanned, read_text(restored), read_text(list_files(spark, root))):
        assert_same_rows(text.lines, [(path, 1, path) for path in paths])
