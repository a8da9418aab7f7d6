"""Idempotency tests: re-exporting a ledger must not duplicate or lose bills."""

from __future__ import annotations

import itertools
import json
import uuid
from datetime import date

import pytest

from tests.helpers import (
    assert_same_rows,
    make_df,
    run_reference_sql,
    values,
    write_tables,
)
from tests.test_restarts import Stopped, make_master_entry
from tillbook.operators.ledger.identity import fingerprint_documents
from tillbook.operators.ledger.layouts import PURCHASES
from tillbook.operators.ledger.segments import segment
from tillbook.plans.ledger.posting import (
    amendment_details,
    ledger_sync,
    post_documents,
    post_replay_list,
)
from tillbook.plans.ledger.release import release_held_documents
from tillbook.sinks import journal
from tillbook.sinks.documents import read_documents
from tillbook.sinks.pacing import RateLimit
from tillbook.sinks.senders import rehearse

MASTER_ENTRIES = [
    make_master_entry(1, 1, "vendor", "Eko", "eko"),
    make_master_entry(2, 1, "item", "Soap_5", "soap"),
]
RELOADED_MASTER_ENTRIES = [
    *MASTER_ENTRIES,
    make_master_entry(3, 2, "vendor", "Eko", "eko again"),
    make_master_entry(4, 2, "item", "Soap_5", "soap again"),
    make_master_entry(5, 2, "item", "Tea_5", "tea"),
    make_master_entry(6, 2, "item", "Tae_5", "misspelt tea"),
]


def bill(
    number: str, rate: str = "5", item: str = "Soap_5", day: str = "1-Jun-23"
) -> list:
    return [[day, "Eko", "", number, "1"], ["", item, *[""] * 6, rate]]


def ledger_rows(**files: list) -> list[dict]:
    return [
        {"source_file": f"purchase_a/{name}.csv", "row_pos": position, "cells": cells}
        for name, bills in files.items()
        for position, cells in enumerate(itertools.chain(*bills), 1)
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given exports, reusing one output directory."""

    def run_job(job, master_entries=MASTER_ENTRIES, options=None, **files):
        rows = ledger_rows(**files)
        data_dir = write_tables(
            tmp_path / uuid.uuid4().hex, ledger_rows=rows, book_masters=master_entries
        )
        return job(spark, data_dir, output_dir=str(tmp_path), **options or {})

    return run_job


@pytest.fixture
def books(tmp_path):
    """Return a dry-run sender that records calls, and a function listing the bill numbers sent."""
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def send(request):
        (
            calls_dir / f"{json.loads(request.body)['bill_number']}.{uuid.uuid4().hex}"
        ).touch()
        return rehearse(request)

    return send, lambda: sorted(path.stem for path in calls_dir.iterdir())


def get_amended_rates(spark, output_dir) -> list[tuple]:
    def parse_rate(content: str) -> float:
        return json.loads(content)["lines"][0]["rate"]

    columns = "doc_number", "created_content", "edited_content"
    amendments = values(spark.read.parquet(f"{output_dir}/amendments"), *columns)
    return [
        (number, parse_rate(before), parse_rate(after))
        for number, before, after in amendments
    ]


def test_fingerprint_depends_on_parsed_values_and_line_order(spark):
    header, soap = bill("B1")
    tea = bill("B1", item="Tea_5")[1]
    reformatted = [*bill("B1", "5.00", day="01-JUN-23"), [], tea]
    rows = ledger_rows(
        a=[[header, soap, tea]], b=[reformatted], c=[[header, tea, soap]]
    )
    fingerprints_df = fingerprint_documents(
        segment(make_df(spark, "ledger_rows", rows))
    )
    _, digests, keys = zip(
        *values(fingerprints_df, "source_file", "digest", "document_key")
    )
    assert digests[0] == digests[1] != digests[2] and len(set(keys)) == 3


def test_new_master_ids_and_file_name_do_not_trigger_resend(run, books):
    send, get_sent = books
    options = {"sender": send, "numbers": ["B1"], "layouts": PURCHASES}
    run(post_replay_list, MASTER_ENTRIES, options, june=[bill("B1")])
    report_df = run(
        post_replay_list,
        RELOADED_MASTER_ENTRIES,
        options,
        renamed=[bill("B0"), bill("B1")],
    )
    assert values(report_df, "n_sent", "outcome") == [(1, "posted")] and get_sent() == [
        "B1"
    ]


def test_editing_posted_bill_creates_amendment(spark, run, books, tmp_path):
    send, get_sent = books
    run(
        post_documents,
        MASTER_ENTRIES,
        {"sender": send},
        june=[bill("B1"), bill("B2", "0")],
    )
    for _ in range(2):
        edited = [bill("B2", "3"), bill("B1", "7"), bill("B1", "9")]
        outcomes_df = run(post_documents, MASTER_ENTRIES, {"sender": send}, june=edited)
    assert values(outcomes_df, "ok") == [(True,)] * 3
    assert get_sent() == ["B1", "B1", "B2", "B2"]
    assert get_amended_rates(spark, tmp_path) == [("B1", 5, 7)]


@pytest.mark.parametrize(
    "job, options", [(post_documents, {}), (ledger_sync, {"batches": 1})]
)
def test_reexport_reports_withdrawals_and_amendments(
    spark, run, books, no_data, tmp_path, job, options
):
    options = options | {"sender": books[0]}
    june = map(bill, ["deleted", "renumbered", "moved", "spoilt", "edited"])
    run(
        job,
        MASTER_ENTRIES,
        options,
        may=[bill("not exported")],
        june=[*june, bill("refused", "0")],
    )
    for _ in range(2):
        june = [bill("new number"), bill("spoilt", "junk"), bill("edited", "7")]
        run(job, MASTER_ENTRIES, options, june=june, july=[bill("moved")])
    withdrawals_df = spark.read.parquet(f"{tmp_path}/withdrawals")
    assert values(withdrawals_df, "doc_number", "total") == [
        ("deleted", 5),
        ("renumbered", 5),
    ]
    details_df = amendment_details(
        spark, no_data, amendments_dir=f"{tmp_path}/amendments"
    )
    assert values(details_df, "doc_number", "change", "difference") == [
        ("edited", "rate", 2)
    ]


def test_dry_run_preserves_failures_from_live_run(spark, run, tmp_path):
    run(
        post_documents,
        MASTER_ENTRIES,
        {"sender": lambda _: (500, "")},
        june=[bill("B1")],
    )
    run(post_documents, june=[bill("B1")])
    assert values(spark.read.csv(f"{tmp_path}/failed_numbers", header=True)) == [
        ("bill", "B1")
    ]


def test_sync_creates_each_voucher_once_across_reexports(spark, run, books, tmp_path):
    send, get_sent = books
    columns = "header_pos", "action", "http_status", "created_pos", "difference"
    options = {"sender": send, "batches": 1}
    june = [*[bill("B1", "0")] * 20, bill("B1"), bill("B1"), bill("B2"), bill("")]
    first_run = values(run(ledger_sync, MASTER_ENTRIES, options, june=june), *columns)
    assert first_run[19:] == [
        (39, "refused", 422, None, None),
        (41, "created", 201, 41, 0),
        (43, "unchanged", None, 41, 0),
        (45, "created", 201, 45, 0),
        (47, "refused", 400, None, None),
    ]
    reexported = [bill("B3"), bill("B2", "8"), bill("B1", "5.0")]
    assert values(
        run(ledger_sync, RELOADED_MASTER_ENTRIES, options, again=reexported), *columns
    ) == [
        (1, "created", 201, 1, 0),
        (3, "amended", None, 45, 3),
        (5, "unchanged", None, 41, 0),
    ]
    combined_df = run(
        ledger_sync, RELOADED_MASTER_ENTRIES, options, june=june, again=reexported
    )
    assert (
        values(combined_df.filter("source_file LIKE '%june%'"), *columns) == first_run
    )
    assert get_sent() == ["B1"] * 21 + ["B2", "B3", "None"]
    assert get_amended_rates(spark, tmp_path) == [("B2", 5, 8)]


def test_interrupted_sync_resumes_without_loss_or_duplicates(run, books, monkeypatch):
    (send, get_sent), batch_counter, send_all = (
        books,
        itertools.count(),
        journal._send_all,
    )
    options = {"sender": send, "batches": 1, "pace": RateLimit(min_waves=2)}
    numbers = sorted(f"B{n}" for n in range(12))

    def fail_on_second_batch(*args):
        if next(batch_counter) == 1:
            raise Stopped
        return send_all(*args)

    monkeypatch.setattr(journal, "_send_all", fail_on_second_batch)
    with pytest.raises(Stopped):
        run(ledger_sync, MASTER_ENTRIES, options, june=map(bill, numbers))
    assert 0 < len(get_sent()) < 12
    restarted_df = run(ledger_sync, MASTER_ENTRIES, options, june=map(bill, numbers))
    assert (
        values(restarted_df, "action") == [("created",)] * 12 and get_sent() == numbers
    )


def test_sync_result_is_independent_of_batching(spark, odd_data):
    assert_same_rows(
        ledger_sync(spark, odd_data, batches=3),
        run_reference_sql(odd_data, "ledger_sync"),
    )


def test_reexport_releases_each_bill_once(spark, run, tmp_path):
    run(release_held_documents, june=[bill("B1"), bill("B3"), bill("B4")])
    reexported = [bill("B1"), bill("B2"), bill("B3"), bill("B4", "6")]
    documents = values(
        run(release_held_documents, june=reexported),
        "header_pos",
        "doc_number",
        "total",
    )
    assert documents == [(1, "B1", 5), (3, "B2", 5), (5, "B3", 5), (7, "B4", 5)]
    written = values(read_documents(spark, f"{tmp_path}/holds"), "bill_number")
    assert written == [("B1",), ("B2",), ("B3",), ("B4",)]
    assert get_amended_rates(spark, tmp_path / "holds") == [("B4", 5, 6)]


def test_held_bills_persist_across_runs_unless_corrected_by_reexport(
    spark, run, tmp_path
):
    may = [bill("B1", item="Tea_5"), bill("B2", item="Oil_5")]
    run(
        release_held_documents,
        may=may,
        june=[bill("B3", item="Tea_5"), bill("B4", item="Tae_5")],
    )
    june = [bill("B5"), bill("B4", item="Tea_5")]
    documents_df = run(
        release_held_documents, RELOADED_MASTER_ENTRIES, {"batches": 1}, june=june
    )
    released = [(f"B{n}", date(2023, 6, 2), None) for n in (1, 3, 4)]
    expected = [*released, ("B2", None, "unknown_item"), ("B5", date(2023, 6, 1), None)]
    assert_same_rows(
        documents_df.select("doc_number", "released_on", "reason"), expected
    )
    written_df = read_documents(spark, f"{tmp_path}/holds")
    assert values(
        written_df, "bill_number", "source_file", "header_pos", "line_items.item_id"
    ) == [
        ("B1", "purchase_a/may.csv", 1, ["tea"]),
        ("B3", "purchase_a/june.csv", 1, ["tea"]),
        ("B4", "purchase_a/june.csv", 3, ["tea"]),
        ("B5", "purchase_a/june.csv", 1, ["soap"]),
    ]
