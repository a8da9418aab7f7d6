"""Tests for document posting, using fake senders that make no network calls."""

from __future__ import annotations

import io
import itertools
import json
import time
import urllib.error
import urllib.request
import uuid

import pytest
from pyspark import TaskContext
from pyspark.sql.types import StructType

from tests.helpers import assert_same_rows, run_reference_sql, values, write_tables
from tillbook.operators.ledger.identity import IDENTITY_SCHEMA
from tillbook.operators.ledger.layouts import PURCHASES
from tillbook.plans.ledger.posting import (
    post_documents,
    post_replay_list,
    resume_posting,
)
from tillbook.schemas import TEXT, make_schema
from tillbook.sinks.pacing import RateLimit
from tillbook.sinks.posting import post
from tillbook.sinks.reports import read_report
from tillbook.sinks.senders import Request, http_sender


@pytest.fixture
def documents(spark):
    def build(*bodies):
        rows = [
            ("june.csv", n, "bill", "Eko", "B_1", None, body, body, f"key-{n}", body)
            for n, body in enumerate(bodies)
        ]
        return spark.createDataFrame(
            rows, StructType([*IDENTITY_SCHEMA, *make_schema(body=TEXT)])
        )

    return build


@pytest.fixture
def service(tmp_path):
    """Return a sender that echoes the body as its status code, and a function listing sent keys."""
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def send(request):
        (calls_dir / f"{request.key}.{uuid.uuid4().hex}").touch()
        return int(request.body), str(time.time())

    return send, lambda: sorted(path.stem for path in calls_dir.iterdir())


def test_records_failures_without_aborting(documents, service, tmp_path):
    send, get_sent_keys = service
    outcomes_df = post(
        documents("201", "400", "crash", "299", "300"), send, str(tmp_path / "journal")
    )
    rows = values(outcomes_df, "header_pos", "http_status", "ok", "response_body")
    expected = [(201, True), (400, False), (None, False), (299, True), (300, False)]
    assert [row[1:3] for row in rows] == expected
    assert rows[2][3].startswith("ValueError")
    assert get_sent_keys() == [key for (key,) in values(outcomes_df, "request_key")]


def test_rejects_journal_without_document_keys(spark, documents, service, tmp_path):
    spark.sql("SELECT 'earlier' AS request_key").write.parquet(f"{tmp_path}/journal")
    with pytest.raises(ValueError, match="posted again"):
        post(documents("201"), service[0], f"{tmp_path}/journal")


def test_restart_sends_only_documents_without_an_outcome(documents, service, tmp_path):
    send, get_sent_keys = service
    pending_df = documents(*["201", "500"] * 15)
    journal_dir = str(tmp_path / "journal")
    assert (
        0
        < post(
            pending_df, send, journal_dir, RateLimit(wave_size=10), max_waves=1
        ).count()
        < 30
    )
    assert post(pending_df, send, journal_dir).count() == 30
    assert post(pending_df, send, journal_dir).count() == 30
    assert len(get_sent_keys()) == len(set(get_sent_keys())) == 30


def test_retry_resends_only_failures_and_returns_latest_outcome(
    documents, service, tmp_path
):
    (send, get_sent_keys), journal_dir, pending_df = (
        service,
        str(tmp_path / "journal"),
        documents("201", "503", "500"),
    )
    post(pending_df, send, journal_dir)
    outcomes_df = post(
        pending_df,
        lambda request: (send(request)[0] - 301, ""),
        journal_dir,
        retry_failed=True,
    )
    expected = [(0, 1, 201), (1, 2, 202), (2, 2, 199)]
    assert values(outcomes_df, "header_pos", "attempt", "http_status") == expected
    assert len(get_sent_keys()) == 5


def test_retries_only_transient_failures(documents, service, tmp_path):
    send, get_sent_keys = service
    pending_df = documents("201", "400", "429", "503", "crash")
    outcomes_df = post(
        pending_df, send, str(tmp_path / "journal"), RateLimit(retries=2, backoff=0.01)
    )
    keys = values(outcomes_df, "header_pos", "request_key")
    assert [get_sent_keys().count(key) for _, key in keys] == [1, 1, 3, 3, 3]


def write_purchase_ledger(data_dir, *bill_numbers, rate="5"):
    rows = [
        {"source_file": "purchase_a/june.csv", "cells": cells}
        for bill_number in bill_numbers
        for cells in (
            ["1-Jun-23", "Eko", "", bill_number, "1"],
            ["", "Soap_5", *[""] * 6, rate],
        )
    ]
    master_keys = [("vendor", "Eko"), ("item", "Soap_5")]
    master_rows = [
        {"entry_no": n, "master_kind": kind, "entry_name": name, "entry_value": str(n)}
        for n, (kind, name) in enumerate(master_keys)
    ]
    return write_tables(data_dir, ledger_rows=rows, book_masters=master_rows)


@pytest.fixture
def books(tmp_path):
    """Return a sender that accepts every bill, and a function listing sent bill numbers."""
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def send(request):
        (
            calls_dir / f"{json.loads(request.body)['bill_number']}.{uuid.uuid4().hex}"
        ).touch()
        return 201, ""

    return send, lambda: sorted(path.stem for path in calls_dir.iterdir())


@pytest.mark.parametrize("job", [post_documents, resume_posting])
def test_reexported_ledger_does_not_drop_or_duplicate_bills(
    spark, books, tmp_path, job
):
    send, get_sent_numbers = books
    for name, bill_numbers in (
        ("first", ["B1", "B3"]),
        ("second", ["B1", "B2", "B3", "B1"]),
    ):
        data_dir = write_purchase_ledger(tmp_path / name, *bill_numbers)
        outcomes_df = job(spark, data_dir, sender=send, output_dir=str(tmp_path))
        assert get_sent_numbers() == sorted(bill_numbers)
    expected = [(1, "B1", 201), (3, "B2", 201), (5, "B3", 201), (7, "B1", 201)]
    assert values(outcomes_df, "header_pos", "doc_number", "http_status") == expected


def test_replay_sends_only_listed_documents_and_writes_next_replay_list(
    spark, books, tmp_path
):
    def replay(data_dir, **kwargs):
        report_df = post_replay_list(
            spark, data_dir, sender=send, output_dir=str(tmp_path), **kwargs
        )
        return values(
            report_df,
            "doc_number",
            "n_accepted",
            "accepted_total",
            "n_rejected",
            "outcome",
        )

    send, get_sent_numbers = books
    first_dir = write_purchase_ledger(tmp_path / "first", "B1", "B2", "B2")
    expected = [("B2", 2, 10, 0, "posted"), ("B3", 0, 0, 0, "not_found")]
    assert replay(first_dir, layouts=PURCHASES, numbers=["B2", "B3"]) == expected
    second_dir = write_purchase_ledger(tmp_path / "second", "B3", rate="junk")
    assert replay(second_dir, numbers=f"{tmp_path}/replay_list") == [
        ("B3", 0, 0, 1, "failed")
    ]
    assert get_sent_numbers() == ["B2", "B2"]
    assert replay(first_dir, whole=True) == [("B1", 1, 5, 0, "posted"), expected[0]]
    assert get_sent_numbers() == ["B1", "B2", "B2"]


def test_idempotency_key_is_stable_across_resends(documents, service, tmp_path):
    send, get_sent_keys = service
    for journal_name in ("first", "second"):
        post(documents("201", "201"), send, str(tmp_path / journal_name))
    assert (len(get_sent_keys()), len(set(get_sent_keys()))) == (4, 2)


def test_enforces_minimum_interval_across_tasks_and_batches(
    documents, service, tmp_path
):
    rate_limit = RateLimit(pause=0.2, wave_seconds=0.8)
    outcomes_df = post(
        documents(*["201"] * 8), service[0], str(tmp_path / "journal"), rate_limit
    )
    timestamps = sorted(float(body) for (body,) in values(outcomes_df, "response_body"))
    assert (
        min(later - earlier for earlier, later in itertools.pairwise(timestamps)) >= 0.2
    )


def test_concurrent_tasks_share_rate_limit_and_back_off_when_throttled(
    documents, tmp_path
):
    log_path = tmp_path / "requests"

    def send_with_latency(request):
        with log_path.open("a") as log_file:
            print(
                time.time(),
                TaskContext.get().partitionId(),
                request.body,
                file=log_file,
            )
        time.sleep(0.15)
        return int(request.body), ""

    rate_limit = RateLimit(rate=20, connections=4, retries=3, backoff=0.4)
    post(
        documents("429", *["201"] * 40),
        send_with_latency,
        str(tmp_path / "journal"),
        rate_limit,
    )
    requests = sorted(
        tuple(map(float, line.split())) for line in log_path.read_text().splitlines()
    )
    timestamps = [ts for ts, _, _ in requests]
    assert (
        len(requests) == 44
        and len({partition_id for _, partition_id, _ in requests}) == 4
    )
    assert all(
        later - earlier >= 0.5 for earlier, later in zip(timestamps, timestamps[10:])
    )
    assert (
        min(later - earlier for earlier, later in itertools.pairwise(timestamps)) < 0.15
    )
    throttled_pairs = itertools.pairwise(
        ts for ts, _, status in requests if status == 429
    )
    delays = [later - earlier for earlier, later in throttled_pairs]
    assert delays == sorted(delays) and all(
        delay > 0.4 * 2**n for n, delay in enumerate(delays)
    )


def test_reports_failed_document_numbers(spark, odd_data, tmp_path):
    post_documents(spark, odd_data, output_dir=str(tmp_path))
    schema = make_schema(doc_kind=TEXT, doc_number=TEXT)
    report_df = read_report(spark, f"{tmp_path}/rehearsal_failed_numbers", schema)
    failed_query = "SELECT DISTINCT doc_kind, doc_number FROM result WHERE NOT ok"
    assert_same_rows(
        report_df, run_reference_sql(odd_data, "post_documents", failed_query)
    )


def test_dry_run_does_not_mark_documents_as_posted(spark, odd_data, tmp_path):
    def send_with_validation(request):
        payload = json.loads(request.body)
        return 202 if "date" in payload and "source_file" not in payload else 400, ""

    dry_run_count = post_documents(spark, odd_data, output_dir=str(tmp_path)).count()
    posted_df = post_documents(
        spark, odd_data, output_dir=str(tmp_path), sender=send_with_validation
    )
    assert values(posted_df, "http_status") == [(202,)] * dry_run_count


@pytest.mark.parametrize("headers, wait", [({}, []), ({"Retry-After": "7"}, [7])])
def test_http_sender_returns_http_error_as_response(monkeypatch, headers, wait):
    requests = []

    def raise_http_error(request, timeout):
        requests.append(request)
        raise urllib.error.HTTPError(
            request.full_url, 429, "", headers, io.BytesIO(b"slow down")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    # The URL and token are dummy values for this test.
    send = http_sender(
        {"bill": "https://books.invalid/bills"}, {"Authorization": "Bearer made-up"}
    )
    assert send(Request("key-1", "bill", '{"name": "é"}')) == (429, "slow down", *wait)
    (request,) = requests
    assert (request.get_method(), request.data) == ("POST", '{"name": "é"}'.encode())
    assert dict(request.header_items()) == {
        "Content-type": "application/json",
        "Idempotency-key": "key-1",
        "Authorization": "Bearer made-up",
    }
