"""Tests for live tables with late, duplicate or out-of-order rows and replayed micro-batches."""

from __future__ import annotations

import itertools
from dataclasses import replace
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    files_under,
    make_bill_line,
    run_reference_sql,
    values,
    write_tables,
)
from tests.odd_tables import make_zip
from tillbook.operators.ledger.documents import document_summaries
from tillbook.plans.inputs import Tables
from tillbook.plans.streams.replays import refresh_on_drop, stream_bill_headers
from tillbook.sources.tables import stream_table
from tillbook.streaming import dumps, ledger, sales


@pytest.fixture
def feed(spark, tmp_path):
    """Return a factory that creates a stream for a table and a function to append rows to it."""
    file_ids = itertools.count()

    def create_stream(table_name):
        input_dir = tmp_path / table_name
        input_dir.mkdir()

        def append_rows(*rows):
            pq.write_table(
                make_arrow_table(table_name, rows),
                input_dir / f"{next(file_ids)}.parquet",
            )

        return stream_table(spark, str(input_dir), table_name), append_rows

    return create_stream


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "live")


def catch_up_with_batch_replay(live_table):
    """Fail after a micro-batch is written but before Spark commits it, then restart to replay it."""

    def apply_and_fail(batch_df, batch_id):
        live_table.apply(batch_df, batch_id)
        raise RuntimeError("stopped for the test")

    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        replace(live_table, apply=apply_and_fail).catch_up()
    live_table.catch_up()


def test_bill_split_across_batches_counts_once(feed, folder):
    stream, append_rows = feed("sales_detail")
    live_table = sales.live_hourly_sales(stream, folder)
    append_rows(make_bill_line(), make_bill_line(billdate="11/5/2023"))
    live_table.catch_up()
    append_rows(
        make_bill_line(billtime="10:59AM"),
        make_bill_line(billnumber="2"),
        make_bill_line(billnumber=None),
    )
    catch_up_with_batch_replay(live_table)
    assert values(live_table.read(), "billnumber", "amount") == [(1, 10), (2, 40)]


def test_deduplication_keeps_earliest_header_despite_late_arrival(feed, folder):
    stream, append_rows = feed("sales_abstract")
    live_table = sales.live_bill_headers(stream, folder, span="week")
    append_rows(make_bill_line(source_file="b", amount=1))
    live_table.catch_up()
    append_rows(make_bill_line(source_file="a", amount=2, customercode=None))
    catch_up_with_batch_replay(live_table)
    assert values(live_table.read(), "customercode", "amount", "copies") == [
        (None, 2, 2)
    ]


def test_line_header_join_handles_either_arrival_order_and_retracts_matches(
    feed, folder
):
    (lines_stream, append_lines), (headers_stream, append_headers) = feed(
        "sales_detail"
    ), feed("sales_abstract")
    live_table = sales.live_new_customer_bills(lines_stream, headers_stream, folder)
    append_lines(make_bill_line(billnumber="1"), make_bill_line(billnumber="3"))
    append_headers(make_bill_line(billnumber="2"), make_bill_line(billnumber="3"))
    live_table.catch_up()
    assert values(live_table.read(), "billnumber") == [("3",)]
    append_lines(make_bill_line(billnumber="1"), make_bill_line(billnumber="2"))
    append_headers(
        make_bill_line(billnumber="1"),
        make_bill_line(billnumber="3", row_pos=0, newcustomertype="OLD"),
    )
    catch_up_with_batch_replay(live_table)
    assert values(live_table.read(), "billnumber", "n_lines") == [("1", 2), ("2", 1)]


def test_late_line_updates_repeat_counts_for_next_three_months(feed, folder):
    stream, append_rows = feed("sales_detail")
    live_table = sales.live_repeat_customers(stream, folder)
    append_rows(
        make_bill_line(billdate="1/4/2023"),
        make_bill_line(billdate="1/5/2023", customercode=6),
    )
    live_table.catch_up()
    append_rows(
        make_bill_line(billdate="1/1/2023"),
        make_bill_line(billdate="1/1/2023", customercode=6),
    )
    catch_up_with_batch_replay(live_table)
    monthly_df = live_table.read().selectExpr(
        "month(month)", "customers", "repeat_customers"
    )
    assert values(monthly_df) == [(1, 2, 0), (4, 1, 1), (5, 1, 0)]
    assert values(live_table.read([date(2023, 4, 1)]), "repeat_customers") == [(1,)]


def test_late_line_merges_sessions_across_midnight(feed, folder):
    stream, append_rows = feed("sales_detail")
    live_table = sales.live_counter_sessions(stream, folder)
    next_day_rows = [
        make_bill_line(billdate="11/5/2023", billtime=time)
        for time in ("12:30AM", "1:31AM")
    ]
    append_rows(make_bill_line(billtime="10:30PM"), *next_day_rows)
    live_table.catch_up()
    assert live_table.read().count() == 3
    append_rows(make_bill_line(billtime="11:30PM"))
    catch_up_with_batch_replay(live_table)
    assert values(live_table.read(), "started_at", "ended_at", "n_lines") == [
        (datetime(2023, 5, 10, 22, 30), datetime(2023, 5, 11, 0, 30), 3),
        (datetime(2023, 5, 11, 1, 31), datetime(2023, 5, 11, 1, 31), 1),
    ]


def test_deduplicates_posting_attempts_across_batches(feed, folder):
    def make_attempt(attempt_id, status):
        attempted_at = datetime(2023, 5, 1, 9, attempt_id)
        return {
            "attempt_id": attempt_id,
            "doc_kind": "bill",
            "attempted_at": attempted_at,
            "http_status": status,
        }

    stream, append_rows = feed("posting_log")
    live_table = ledger.live_posting_health(stream, folder)
    append_rows(make_attempt(1, 201), make_attempt(2, 429))
    live_table.catch_up()
    append_rows(make_attempt(2, 429), make_attempt(3, None), make_attempt(4, 500))
    catch_up_with_batch_replay(live_table)
    assert values(live_table.read()) == [
        ("bill", datetime(2023, 5, 1, 9), 4, 1, 1, 1, 1)
    ]


def test_backlog_is_processed_in_multiple_batches_without_state_store(
    spark, folder, tmp_path
):
    (tmp_path / "inbox").mkdir()
    for day in range(1, 5):
        attempts = [
            {"attempt_id": n, "attempted_at": datetime(2023, 5, n)} for n in (1, day)
        ]
        pq.write_table(
            make_arrow_table("posting_log", attempts), tmp_path / f"inbox/{day}.parquet"
        )
    stream = stream_table(spark, f"{tmp_path}/inbox", "posting_log", batch_bytes=1)
    live_table = ledger.live_posting_health(stream, folder)
    live_table.catch_up()
    assert len(list((tmp_path / "live/table/deltas").iterdir())) == 4
    assert not (tmp_path / "live/progress/state").exists()
    assert values(live_table.read(), "attempts") == [(1,)] * 4
    assert values(live_table.read([date(2023, 5, 2)]), "hour_start") == [
        (datetime(2023, 5, 2),)
    ]


def test_job_backfills_once_then_processes_only_new_files(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        sales_abstract=[make_bill_line(source_file=name) for name in "abcd"],
    )
    stream_bill_headers(spark, data_dir, output_dir=str(tmp_path))
    input_dir = tmp_path / "live/bill_headers/inbox/sales_abstract"
    pq.write_table(
        make_arrow_table("sales_abstract", [make_bill_line(billnumber="2")]),
        input_dir / "today.parquet",
    )
    headers_df = stream_bill_headers(spark, data_dir, output_dir=str(tmp_path))
    assert values(headers_df, "billnumber", "copies") == [("1", 4), ("2", 1)]


def test_ledger_file_redelivery_is_idempotent(spark, feed, folder, odd_data):
    tables = Tables(spark, odd_data)
    rows = [row.asDict() for row in tables["ledger_rows"].collect()]
    stream, append_rows = feed("ledger_rows")
    live_table = ledger.live_documents(stream, tables["book_masters"], folder)
    append_rows(*(row for row in rows if "short" in row["source_file"]))
    live_table.catch_up()
    append_rows(*rows)
    append_rows(*rows)
    catch_up_with_batch_replay(live_table)
    assert_same_rows(
        document_summaries(live_table.read()),
        run_reference_sql(odd_data, "ledger_documents_json"),
    )


def make_dump_row(site, day, *amounts, cut_off=False):
    header = "AlternateStoreCode,StoreCode,BillSeries,BillDate,BillTime,Amount\n"
    rows = "".join(f"7,70,SC,1/5/2023,9:00AM,{amount}\n" for amount in amounts)
    content = make_zip(dump=("\n" * 5 + header + rows).encode())
    return {
        "file_path": f"{site}/dump/salesdetailmonthly_202305{day:02d}.zip",
        "arrived_at": datetime(2023, 6, 1),
        # Optionally truncate the archive to simulate corruption.
        "file_bytes": content[:50] if cut_off else content,
    }


def test_streams_directly_from_landing_directory(spark, no_data, tmp_path):
    def write_dump_and_refresh(dump_row):
        path = tmp_path / "landing" / dump_row["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(dump_row["file_bytes"])
        dirs = {"landing_dir": f"{tmp_path}/landing", "output_dir": str(tmp_path)}
        return values(refresh_on_drop(spark, no_data, **dirs), "site", "amount")

    assert write_dump_and_refresh(make_dump_row("a b", 2, 1)) == [("a b", 1)]
    assert write_dump_and_refresh(make_dump_row("a b", 3, 1, 4)) == [("a b", 5)]


def test_only_newer_readable_dump_replaces_report(spark, feed, folder, tmp_path):
    stream, append_rows = feed("landing_files")
    live_table = dumps.live_dump_report(stream, folder)
    append_rows(make_dump_row("a", 2, 1), make_dump_row("b", 2, 2))
    live_table.catch_up()
    append_rows(make_dump_row("a", 5, 10, 20), make_dump_row("b", 5))
    catch_up_with_batch_replay(live_table)
    assert values(live_table.read(), "site", "amount") == [("a", 30)]

    files_before = files_under(tmp_path / "live/report")
    append_rows(
        make_dump_row("a", 3, 7),
        make_dump_row("b", 3, 7),
        make_dump_row("a", 5, 10, 20),
        make_dump_row("a", 9, 7, cut_off=True),
    )
    live_table.catch_up()
    assert files_under(tmp_path / "live/report") == files_before
    quarantined_df = spark.read.parquet(f"{folder}/quarantine/dumps")
    assert values(quarantined_df, "file_path") == [
        ("a/dump/salesdetailmonthly_20230509.zip",)
    ]
