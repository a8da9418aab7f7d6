"""Tests for posting under mid-batch crashes and throttling. Senders make no network calls."""

from __future__ import annotations

import os
import shutil
import time
from collections import Counter
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.sql.types import StructType

from tests.helpers import files_under, values
from tests.test_restarts import Stopped
from tillbook import storage
from tillbook.operators.ledger.identity import IDENTITY_SCHEMA
from tillbook.schemas import TEXT, make_schema
from tillbook.sinks import journal
from tillbook.sinks.pacing import RateLimit
from tillbook.sinks.posting import post, sync

SINGLE_CONNECTION_PACE = RateLimit(connections=1)


def make_bills_df(spark, *statuses: str, copies: int = 1, edition: str = ""):
    """Build bills whose body is the status to return; each run of ``copies`` shares a bill number."""
    rows = [
        (
            "june.csv",
            n,
            "bill",
            "Eko",
            f"B{n // copies}",
            Decimal(n),
            edition,
            key,
            key,
            status,
        )
        for n, status in enumerate(statuses)
        for key in [f"{edition}key/{n}"]
    ]
    return spark.createDataFrame(
        rows, StructType([*IDENTITY_SCHEMA, *make_schema(body=TEXT)])
    )


@pytest.fixture
def fatal_service(tmp_path):
    """Return a sender that kills its worker on request 7, and a function counting requests per key."""
    log_path = tmp_path / "requests"

    def send(request):
        with log_path.open("a") as log_file:
            print(request.key, file=log_file)
        if len(log_path.read_text().split()) == 7:
            os._exit(1)
        return int(request.body), f"réponse {request.key}"

    return send, lambda: sorted(Counter(log_path.read_text().split()).values())


def expect_worker_crash():
    return pytest.raises(Exception, match="exited unexpectedly")


def test_restart_after_mid_batch_crash_resends_only_in_flight_request(
    spark, fatal_service, tmp_path, monkeypatch
):
    (send, get_request_counts), journal_dir = fatal_service, str(
        tmp_path / "the journal"
    )
    pending_df = make_bills_df(spark, *["201", "400", "no reply"] * 4)
    with expect_worker_crash():
        post(pending_df, send, journal_dir, SINGLE_CONNECTION_PACE)

    def raise_stopped(*_):
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(storage, "touch", raise_stopped)
        post(pending_df, send, journal_dir)
    outcomes_df = post(pending_df, send, journal_dir, RateLimit(connections=3))
    assert values(outcomes_df, "header_pos", "http_status") == list(
        enumerate([201, 400, None] * 4)
    )
    assert get_request_counts() == [1] * 11 + [2]
    entries_df = journal.Journal(spark, journal_dir).entries()
    assert values(entries_df, "total", "attempt") == [(n, 1) for n in range(12)]


def test_retried_task_reuses_responses_from_failed_attempt(
    spark, fatal_service, tmp_path, monkeypatch
):
    (send, get_request_counts), original_send_all = fatal_service, journal._send_all

    def send_all_with_one_crash(*args):
        batch_df = original_send_all(*args)
        with expect_worker_crash():
            batch_df.collect()
        return batch_df

    monkeypatch.setattr(journal, "_send_all", send_all_with_one_crash)
    pending_df = make_bills_df(spark, *["422", "201", "201"] * 5, copies=3)
    outcomes_df = sync(
        pending_df, send, str(tmp_path / "journal"), SINGLE_CONNECTION_PACE
    )
    expected_actions = ["refused", "created", "unchanged"] * 5
    assert values(outcomes_df, "header_pos", "action") == list(
        enumerate(expected_actions)
    )
    responses = values(
        outcomes_df.filter("action = 'created'"), "header_pos", "response_body"
    )
    assert responses == [(n, f"réponse key/{n}") for n in range(1, 15, 3)]
    assert get_request_counts() == [1] * 9 + [2]
    assert not any((tmp_path / "journal" / "_receipts").iterdir())


@pytest.mark.parametrize("job", [post, sync])
def test_documents_created_before_crash_are_not_recreated_after_edit(
    spark, fatal_service, tmp_path, job
):
    (send, get_request_counts), journal_dir = fatal_service, tmp_path / "journal"
    with expect_worker_crash():
        job(
            make_bills_df(spark, *["201"] * 10),
            send,
            str(journal_dir),
            SINGLE_CONNECTION_PACE,
        )
    journal.Journal.resumed(spark, str(journal_dir))
    for part_file in files_under(journal_dir):
        shutil.copy(part_file, part_file.with_stem(f"{part_file.stem}-again"))
    outcomes_df = job(
        make_bills_df(spark, *["201"] * 10, edition="edited-"), send, str(journal_dir)
    )
    assert (
        outcomes_df.count(),
        outcomes_df.filter("created_content = ''").count(),
    ) == (10, 6)
    assert len(get_request_counts()) == 7 + 4


def test_throttling_one_connection_pauses_all_connections(spark, tmp_path):
    log_path = tmp_path / "requests"
    log_path.touch()

    def send(request):
        partition_id = TaskContext.get().partitionId()
        log_entries = [line.split() for line in log_path.read_text().splitlines()]
        all_started = {entry[1] for entry in log_entries} == {"0", "1", "2"}
        should_throttle = (
            partition_id == 0
            and all_started
            and all(entry[2] == "201" for entry in log_entries)
        )
        time.sleep(0.05 if all_started else 0.5)
        with log_path.open("a") as log_file:
            log_file.write(
                f"{time.time()} {partition_id} {429 if should_throttle else 201}\n"
            )
        return (429, "", 2) if should_throttle else (201, "")

    outcomes_df = post(
        make_bills_df(spark, *[""] * 90),
        send,
        str(tmp_path / "journal"),
        RateLimit(connections=3),
    )
    assert outcomes_df.filter("ok").count() == 89
    responses = [
        tuple(map(float, line.split())) for line in log_path.read_text().splitlines()
    ]
    (throttled_at,) = (ts for ts, _, status in responses if status == 429)
    assert sum(0 < ts - throttled_at < 2 for ts, _, _ in responses) <= 4
    assert {
        partition_id for ts, partition_id, _ in responses if ts - throttled_at >= 2
    } == {0, 1, 2}
