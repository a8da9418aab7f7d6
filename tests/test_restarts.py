"""Tests for stateful jobs under reruns, interruptions and partial failures."""

from __future__ import annotations

import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    files_under,
    make_df,
    make_bill_line,
    run_reference_sql,
    values,
    write_tables,
)
from tillbook import storage
from tillbook.plans.inputs import StaleFactTableError, Tables
from tillbook.plans.intake.facts import (
    clean_sales_lines,
    merge_product_totals,
    publish_month_partition,
)
from tillbook.plans.ledger.names import merge_master_exports
from tillbook.plans.ledger.release import release_held_documents
from tillbook.plans.reports import daily, salespeople, stores
from tillbook.schemas import SchemaMismatchError
from tillbook.sinks import stored_table
from tillbook.sinks.documents import read_documents


class Stopped(Exception):
    pass


def stop(*_):
    raise Stopped


def make_sales_detail_df(spark, *source_files):
    months_by_file = {"april": [4, 3], "may": [5, 4], "june": [6]}
    rows = [
        make_bill_line(source_file=name, billdate=f"1/{month}/2023")
        for name in source_files
        for month in months_by_file[name]
    ]
    return make_df(spark, "sales_detail", rows)


def get_monthly_line_counts(totals_df):
    return {
        bill_date.month: count
        for bill_date, count in values(totals_df, "billdate", "n_lines")
    }


def test_merge_is_idempotent_per_export_and_append_only(spark, tmp_path):
    merge_product_totals(make_sales_detail_df(spark, "april"), str(tmp_path))
    files_before = files_under(tmp_path)
    totals_df = merge_product_totals(
        make_sales_detail_df(spark, "april", "may"), str(tmp_path)
    )
    assert get_monthly_line_counts(totals_df) == {3: 1, 4: 2, 5: 1}
    assert files_before < files_under(tmp_path)


def test_compaction_rewrites_only_changed_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MOST_DELTAS", 1)
    for name in ("april", "may"):
        merge_product_totals(make_sales_detail_df(spark, name), str(tmp_path))
    files_before = files_under(tmp_path / "product_totals/rows")
    totals_df = merge_product_totals(make_sales_detail_df(spark, "june"), str(tmp_path))
    assert get_monthly_line_counts(totals_df) == {3: 1, 4: 2, 5: 1, 6: 1}
    new_files = files_under(tmp_path / "product_totals/rows") - files_before
    assert {path.parents[1].name for path in new_files} == {
        "part=2023-04-01",
        "part=2023-05-01",
    }


def fail_before_marker_write(patch, marker):
    original_touch = storage.touch
    patch.setattr(
        storage,
        "touch",
        lambda spark, path: (
            stop() if f"/{marker}" in path else original_touch(spark, path)
        ),
    )


@pytest.mark.parametrize("moment", ["staged", "replacing", "compacted", "merged"])
def test_interrupted_merge_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch, moment
):
    monkeypatch.setattr(stored_table, "MOST_DELTAS", 1)
    merge_product_totals(make_sales_detail_df(spark, "april"), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        if moment == "replacing":
            patch.setattr(stored_table.StoredTable, "replace_parts", stop)
        fail_before_marker_write(patch, moment)
        merge_product_totals(make_sales_detail_df(spark, "may"), str(tmp_path))
    totals_df = merge_product_totals(
        make_sales_detail_df(spark, "may", "june"), str(tmp_path)
    )
    assert get_monthly_line_counts(totals_df) == {3: 1, 4: 2, 5: 1, 6: 1}


def make_master_entry(entry_no, export_day, kind, name, value):
    entry = {"master_kind": kind, "entry_name": name, "entry_value": value}
    return entry | {"entry_no": entry_no, "exported_on": date(2023, 6, export_day)}


def test_master_data_merge_handles_interruption_and_out_of_order_exports(
    spark, tmp_path, monkeypatch
):
    def merge(*entries):
        return merge_master_exports(
            make_df(spark, "book_masters", entries), str(tmp_path)
        )

    old_entry = make_master_entry(1, 1, "item", "Soap", "11")
    new_entry = make_master_entry(2, 2, "item", "Soap", None)
    merge(new_entry)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        fail_before_marker_write(patch, "merged")
        merge(old_entry)
    assert values(merge(old_entry, new_entry)) == [
        ("item", "Soap", 2, None, 2, date(2023, 6, 1))
    ]


def test_held_document_is_released_once_with_ids_as_of_release_date(
    spark, tmp_path, monkeypatch
):
    bills = zip(["1-Jun-23"] * 3 + ["junk"], ["Soap_5", "Oil_5", "Tea_5", "Oil_5"])
    rows = [
        {"source_file": "purchase_a/june.csv", "cells": cells}
        for n, (bill_date, item) in enumerate(bills)
        for cells in ([bill_date, "Eko", "", f"B{n}", "1"], ["", item, *[""] * 6, "5"])
    ]
    master_rows = [
        make_master_entry(1, 1, "vendor", "Eko", "first"),
        make_master_entry(2, 2, "item", "Soap_5", "soap"),
        make_master_entry(3, 3, "vendor", "Eko", ""),
        make_master_entry(4, 4, "item", "Oil_5", "oil"),
        make_master_entry(5, 5, "vendor", "Eko", "second"),
        make_master_entry(6, 6, "item", "Oil_5", "new oil"),
    ]
    data_dir = write_tables(
        tmp_path / "data", ledger_rows=rows, book_masters=master_rows
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        fail_before_marker_write(patch, "finished/1")
        release_held_documents(spark, data_dir, output_dir=str(tmp_path))
    documents_df = release_held_documents(
        spark, data_dir, output_dir=str(tmp_path), batches=1
    )
    assert values(
        documents_df, "doc_number", "released_on", "party_id", "total", "reason"
    ) == [
        ("B0", date(2023, 6, 2), "first", 5, None),
        ("B1", date(2023, 6, 5), "second", 5, None),
        ("B2", None, None, None, "unknown_item"),
        ("B3", None, None, None, "bad_date"),
    ]
    written_df = read_documents(spark, f"{tmp_path}/holds").select(
        "bill_number", "line_items.item_id"
    )
    assert values(written_df) == [("B0", ["soap"]), ("B1", ["oil"])]


def test_later_run_preserves_corrected_month_partition(spark, tmp_path):
    lines = [
        make_bill_line(source_file=f"WS_{month}_2023_Detail.csv")
        for month in ("May", "Jun")
    ]
    data_dir = write_tables(tmp_path / "data", sales_detail=lines)
    publish_month_partition(spark, data_dir, output_dir=str(tmp_path))
    may_files = files_under(tmp_path / "monthly")
    july_run_date = date(2023, 7, 1)
    totals_df = publish_month_partition(
        spark, data_dir, run_date=july_run_date, output_dir=str(tmp_path)
    )
    assert values(totals_df, "report_month", "n_lines") == [(5, 2)]
    assert may_files <= files_under(tmp_path / "monthly")


def test_backfill_skips_completed_months(spark, odd_data, tmp_path):
    salespeople.publish_scorecards(
        Tables(spark, odd_data), [date(2023, 2, 1)], str(tmp_path)
    )
    february_files = files_under(tmp_path / "monthly/scorecard")
    assert {path.parents[1].name for path in february_files} == {"report_month=2"}
    totals_df = salespeople.scorecard_backfill(
        spark, odd_data, output_dir=str(tmp_path)
    )
    assert_same_rows(totals_df, run_reference_sql(odd_data, "scorecard_backfill"))
    assert february_files < files_under(tmp_path / "monthly/scorecard")


def test_scorecard_rerun_overwrites_all_four_outputs(spark, odd_data, tmp_path):
    for _ in range(2):
        salespeople.scorecard(spark, odd_data, output_dir=str(tmp_path))
    may_query = "FROM result WHERE strftime(billdate, '%Y-%m') = '2023-05'"
    for name in ("scorecard", "user_sales", "offer_otc_extract", "returns_summary"):
        written_df = spark.read.csv(
            str(tmp_path / name), header=True, multiLine=True, escape='"'
        )
        expected = run_reference_sql(
            odd_data, name, "FROM result" if name == "returns_summary" else may_query
        )
        assert (written_df.count(), len(written_df.columns)) == (
            len(expected),
            len(expected[0]),
        )


def test_daily_report_failure_is_isolated_and_rerun_completes(
    spark, odd_data, tmp_path
):
    def run_reports(reports):
        return daily.daily_report_run(
            spark, odd_data, output_dir=str(tmp_path), reports=reports
        )

    report_names = ("returns_summary", "repeat_acute_chronic")
    reports = {name: daily.ALL_REPORTS[name] for name in report_names}
    with pytest.raises(daily.ReportsFailedError, match="repeat_acute_chronic"):
        run_reports(reports | {"repeat_acute_chronic": stop})
    outcomes_df = spark.read.csv(f"{tmp_path}/monthly/outcomes", header=True)
    failed, succeeded = values(outcomes_df, "n_rows", "error")
    assert failed == (None, "Stopped: ") and succeeded[1] is None

    row_counts = dict(values(run_reports(reports), "report", "n_rows"))
    assert row_counts["returns_summary"] == int(succeeded[0]) > 0
    assert row_counts["repeat_acute_chronic"] > 0


def test_reports_read_fact_table_and_fail_when_it_is_stale(spark, odd_data, tmp_path):
    data_dir = str(shutil.copytree(odd_data, tmp_path / "data"))
    valid_df = clean_sales_lines(spark, data_dir, output_dir=data_dir)
    quarantined_df = spark.read.parquet(f"{data_dir}/quarantine/sales_detail")
    assert (
        valid_df.count() + quarantined_df.count()
        == Tables(spark, odd_data)["sales_detail"].count()
    )
    assert all(
        "sales_lines" in path for path in Tables(spark, data_dir).lines().inputFiles()
    )
    assert_same_rows(
        stores.repeat_customers(spark, data_dir),
        run_reference_sql(odd_data, "repeat_customers"),
    )

    write_tables(tmp_path / "data", sales_detail=[make_bill_line()])
    with pytest.raises(StaleFactTableError):
        stores.repeat_customers(spark, data_dir)


def test_cleaning_rejects_export_with_schema_mismatch(spark, tmp_path):
    raw_df = (
        make_df(spark, "sales_detail", [make_bill_line()])
        .drop("tax")
        .withColumn("amount", F.lit("ten"))
    )
    raw_df.write.parquet(f"{tmp_path}/sales_detail.parquet")
    with pytest.raises(SchemaMismatchError, match="amount .* string; tax .* missing"):
        clean_sales_lines(spark, str(tmp_path))
