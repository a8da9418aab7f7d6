"""Tests for landing-zone jobs against a reference built with ``zipfile`` and ``csv``."""

from __future__ import annotations

import csv
import io
import re
import zipfile
import zlib
from collections import defaultdict
from contextlib import suppress
from datetime import date, datetime, timedelta
from decimal import Decimal
from typing import NamedTuple

import pytest

from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    parametrize_jobs,
    run_reference_sql,
)
from tillbook.plans.intake import folders, landed
from tillbook.plans.reports.daily import daily_report_run
from tillbook.plans.streams.replays import refresh_on_drop
from tillbook.schemas import DUMP_COLUMNS, LONG, POLICY_COLUMNS, TABLE_SCHEMAS, TEXT

RUN_DATE = date(2023, 6, 1)


class Dump(NamedTuple):
    stamp: date
    arrived_at: datetime
    path: str
    site: str
    kind: str
    month: date
    rows: list[dict] | None


def cast_cell(cell: str | None, data_type):
    if data_type == TEXT:
        return cell or None
    if not re.fullmatch(r"-?[0-9]{1,14}(\.[0-9]{1,2})?", cell or ""):
        return None
    return int(Decimal(cell)) if data_type == LONG else Decimal(cell)


def read_dump(path: str, content: bytes) -> list[dict] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        (member,) = archive.namelist()
        lines = re.split("\r?\n", archive.read(member).decode("utf-8-sig"))
    except (zipfile.BadZipFile, zlib.error, ValueError, EOFError):
        return None
    header, *records = csv.reader(lines[5:])
    columns = [name.replace(" ", "").lower() for name in header]
    return [
        {"source_file": path, "row_pos": position}
        | {
            f.name: cast_cell(dict(zip(columns, cells)).get(f.name), f.dataType)
            for f in DUMP_COLUMNS
        }
        for position, cells in enumerate(records, 7)
        if len(cells) == len(columns)
    ]


@pytest.fixture
def dumps(data):
    """Return all dumps, oldest first."""
    parsed_dumps = []
    for path, arrived_at, content in (
        connect_duckdb(data).execute("FROM landing_files").fetchall()
    ):
        match = re.fullmatch(
            r"([^/]+)/dump/sales(detail|abstract)monthly_(\d{8})[^/]*\.zip", path
        )
        try:
            stamp = date.fromisoformat(match[3] if match else "")
        except ValueError:
            continue
        month = (stamp - timedelta(days=1)).replace(day=1)
        rows = read_dump(path, content)
        parsed_dumps.append(
            Dump(stamp, arrived_at, path, match[1], match[2], month, rows)
        )
    return sorted(parsed_dumps)


@pytest.fixture
def details(dumps):
    return [dump for dump in dumps if dump.kind == "detail" and dump.rows is not None]


@parametrize_jobs(landed.scan_zipped_dumps)
def test_scans_all_readable_dumps(result, dumps):
    expected = [
        (
            dump.path,
            row["row_pos"],
            dump.kind,
            dump.stamp,
            *map(row.get, DUMP_COLUMNS.names),
        )
        for dump in dumps
        for row in dump.rows or ()
    ]
    assert_same_rows(result.rows, expected)


@parametrize_jobs(landed.scan_dated_drop)
def test_reports_status_per_site_for_run_date(result, data, dumps):
    paths = (
        connect_duckdb(data).execute("SELECT file_path FROM landing_files").fetchall()
    )
    expected = []
    for site in {path.split("/")[0] for (path,) in paths}:
        for kind in ("detail", "abstract"):
            received = [
                d for d in dumps if (d.site, d.kind, d.stamp) == (site, kind, RUN_DATE)
            ]
            readable = [dump.path for dump in received if dump.rows is not None]
            status = "ok" if readable else "unreadable" if received else "missing"
            expected.append(
                (site, kind, len(received), readable[-1] if readable else None, status)
            )
    assert_same_rows(result.rows, expected)


@parametrize_jobs(landed.snapshot_changes)
def test_diffs_consecutive_snapshots(result, data, details):
    totals_query = """
        SELECT (storecode, billdate, billseries, billnumber), (count(*), coalesce(sum(amount), 0))
        FROM result
        WHERE COLUMNS(['storecode', 'billdate', 'billseries', 'billnumber']) IS NOT NULL
        GROUP BY 1
    """
    previous, expected = defaultdict(dict), []
    for dump in details:
        old = previous[dump.site, dump.month]
        new = dict(
            run_reference_sql(data, "typed_lines", totals_query, sales_detail=dump.rows)
        )
        for bill_key in old.keys() | new.keys():
            before = old.get(bill_key, (None, None))
            after = new.get(bill_key, (None, None))
            change = (
                "added"
                if bill_key not in old
                else "removed" if bill_key not in new else "changed"
            )
            if before != after:
                expected.append((dump.path, *bill_key, change, *before, *after))
        previous[dump.site, dump.month] = new
    assert_same_rows(result.rows, expected)


@parametrize_jobs(refresh_on_drop)
def test_streaming_report_reflects_latest_dump_per_month(result, data, details):
    latest_dumps = {(dump.site, dump.month): dump for dump in details}
    expected = [
        (dump.site, dump.month, *row[:3], dump.stamp, *row[3:])
        for dump in latest_dumps.values()
        for row in run_reference_sql(
            data, "busy_hours", "FROM result", sales_detail=dump.rows
        )
    ]
    assert_same_rows(result.rows, expected)


@parametrize_jobs(folders.landing_folder_audit)
def test_audit_covers_every_file(result, data, dumps):
    readable = [dump for dump in dumps if dump.rows is not None]
    latest_paths = {
        (dump.site, dump.kind, dump.month): dump.path for dump in readable
    }.values()
    expected = {dump.path: (dump.kind, "unreadable", None) for dump in dumps}
    for dump in readable:
        status = "current" if dump.path in latest_paths else "superseded"
        expected[dump.path] = dump.kind, status, len(dump.rows)
    readers = {
        "history": "scan_report_csv",
        "policy": "scan_master_csv",
        "ledger": "scan_ledger_csv",
        "export": "consolidate_exports",
    }
    for kind, reader in readers.items():
        counts = run_reference_sql(
            data, reader, "SELECT source_file, count(*) FROM result GROUP BY 1"
        )
        expected |= {path: (kind, "current", count) for path, count in counts}

    sizes = connect_duckdb(data).execute(
        "SELECT file_path, octet_length(file_bytes) FROM landing_files"
    )
    assert_same_rows(
        [(row.file_path, row.n_bytes) for row in result.rows], sizes.fetchall()
    )
    for path, _, _, kind, status, n_rows, _ in result.rows:
        default = (
            (kind, "current", 0) if kind in readers else ("stray", "ignored", None)
        )
        assert (kind, status, n_rows) == expected.get(path, default)


@pytest.fixture
def best_files(data, details):
    """Return the (site, month) of each selected source file, and the raw rows of those files."""
    selected_paths = {(dump.site, dump.month): dump.path for dump in details}
    for (path,) in (
        connect_duckdb(data).execute("SELECT file_path FROM landing_files").fetchall()
    ):
        if match := re.fullmatch(
            r"([^/]+)/history/WS_([A-Z][a-z]{2}_\d{4})_Detail\.csv", path
        ):
            with suppress(ValueError):
                selected_paths[
                    match[1], datetime.strptime(match[2], "%b_%Y").date()
                ] = path
    site_month_by_path = {
        path: site_month for site_month, path in selected_paths.items()
    }
    rows = [
        dict(zip(TABLE_SCHEMAS["sales_detail"].names, row))
        for row in run_reference_sql(data, "scan_report_csv")
    ]
    rows += [row for dump in details for row in dump.rows]
    return site_month_by_path, [
        row for row in rows if row["source_file"] in site_month_by_path
    ]


@parametrize_jobs(folders.monthly_sales_import)
def test_monthly_import_loads_cleaned_lines_from_selected_files(
    result, data, best_files
):
    site_month_by_path, rows = best_files
    lines = run_reference_sql(data, "clean_sales_lines", sales_detail=rows)
    assert_same_rows(
        result.rows, [(*site_month_by_path[row[0]], *row) for row in lines]
    )


@parametrize_jobs(folders.customer_month_history)
def test_customer_month_history_uses_selected_files(result, data, best_files):
    active_months_query = """
        SELECT alternatestorecode, customercode, list(DISTINCT month ORDER BY month)
        FROM result
        WHERE billseries = 'SC' AND salesmanname IS NOT NULL AND customercode IS NOT NULL
        GROUP BY ALL
    """

    def is_repeat(target: date, months: list[date]) -> bool:
        return any(
            1 <= 12 * (target.year - m.year) + target.month - m.month <= 3
            for m in months
        )

    expected = [
        (
            *customer_key,
            months,
            [m for m in months if is_repeat(m, months)],
            is_repeat(RUN_DATE, months),
        )
        for *customer_key, months in run_reference_sql(
            data, "clean_lines", active_months_query, sales_detail=best_files[1]
        )
    ]
    assert_same_rows(result.rows, expected)


@parametrize_jobs(landed.landed_documents)
def test_landed_and_stored_ledgers_produce_same_documents(result, data):
    ledger_rows_query = r"""
        SELECT if(contains(source_file, '/ledgers/'), 'purchase_a/', 'credit_a/') || source_file,
            row_pos, cells
        FROM result
        WHERE line_text <> '' AND (
            contains(source_file, '/ledgers/')
            OR (contains(source_file, '/exports/') AND row_pos > 8)
        )
    """
    columns = TABLE_SCHEMAS["ledger_rows"].names
    rows = [
        dict(zip(columns, row))
        for row in run_reference_sql(data, "landed_lines", ledger_rows_query)
    ]
    expected = run_reference_sql(
        data, "ledger_documents_json", "FROM result", ledger_rows=rows
    )
    assert_same_rows(result.rows, expected)


@parametrize_jobs(daily_report_run)
def test_daily_reports_match_reference_sql(result, data, dumps):
    selected_dumps = {
        (d.site, d.kind): d for d in dumps if d.stamp == RUN_DATE and d.rows is not None
    }
    tables = {
        f"sales_{kind}": [
            row
            for dump in selected_dumps.values()
            if dump.kind == kind
            for row in dump.rows
        ]
        for kind in ("detail", "abstract")
    }
    tables["stock_policy"] = [
        dict(zip(POLICY_COLUMNS.names, row[2:]))
        for row in run_reference_sql(data, "scan_master_csv")
    ]
    closed_months_query = (
        "FROM result WHERE regexp_matches(source_file, '_(Feb|Mar|Apr)_2023_')"
    )
    history = [
        dict(zip(TABLE_SCHEMAS["sales_detail"].names, row))
        for row in run_reference_sql(data, "scan_report_csv", closed_months_query)
    ]

    def summarize_report(report, where="true", **overrides):
        query = f"SELECT count(*), coalesce(sum(amount), 0) FROM result WHERE {where}"
        return (
            report,
            2023,
            5,
            *run_reference_sql(data, report, query, **tables | overrides)[0],
        )

    may_filter = "strftime(billdate, '%Y-%m') = '2023-05'"
    expected = [
        *(
            summarize_report(name, may_filter)
            for name in ("scorecard", "user_sales", "offer_otc_extract")
        ),
        summarize_report("returns_summary"),
        summarize_report("hourly_sales"),
        summarize_report(
            "repeat_customers", sales_detail=tables["sales_detail"] + history
        ),
    ]
    assert_same_rows(result.rows, expected)
