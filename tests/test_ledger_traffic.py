"""Tests for how often ledger jobs materialize document payloads."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from tests.helpers import assert_same_rows, files_under, make_df, values, write_tables
from tests.test_identity import RELOADED_MASTER_ENTRIES, bill, ledger_rows
from tillbook import workspace
from tillbook.operators.ledger.identity import fingerprint_documents
from tillbook.operators.ledger.segments import segment
from tillbook.plans.ledger import posting, release

NUM_BILLS = 20


@pytest.fixture
def copies(monkeypatch):
    """Count the non-null values written to scratch storage per payload column during a test."""
    counts = Counter()
    original_store = workspace._store

    def store_and_count(*args, **kwargs):
        stored_df = original_store(*args, **kwargs)
        for column in {"content", "created_content", "body"}.intersection(
            stored_df.columns
        ):
            counts.update({column: stored_df.dropna(subset=column).count()})
        return stored_df

    monkeypatch.setattr(workspace, "_store", store_and_count)
    return counts


def write_ledger_exports(data_dir, **extra_files) -> str:
    rows = ledger_rows(april=[bill(f"B{n}") for n in range(NUM_BILLS)], **extra_files)
    return write_tables(
        data_dir, ledger_rows=rows, book_masters=RELOADED_MASTER_ENTRIES
    )


def test_document_keys_match_with_and_without_broadcast(spark, configure):
    rows = ledger_rows(
        april=[bill("B1"), bill("B2"), bill("B1")], may=[bill("B1"), bill("B3")]
    )
    segments_df = workspace.materialize(
        segment(make_df(spark, "ledger_rows", rows)), "segments"
    )
    with_broadcast = values(fingerprint_documents(segments_df))
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert (
        with_broadcast == values(fingerprint_documents(segments_df))
        and len({row[-1] for row in with_broadcast}) == 5
    )


def test_later_reload_does_not_rematerialize_released_documents(
    spark, tmp_path, copies
):
    documents_df = release.release_held_documents(
        spark, write_ledger_exports(tmp_path), batches=2
    )
    assert values(documents_df, "party_id") == [("eko",)] * NUM_BILLS
    assert copies["content"] == 3 * NUM_BILLS


def test_later_reload_resumes_from_carried_over_state(spark, tmp_path, copies):
    data_dir = write_ledger_exports(
        tmp_path, may=[bill("T1", item="Tea_5"), bill("O1", item="Oil_5")]
    )
    documents_df = release.release_held_documents(spark, data_dir, batches=2)
    may_df = documents_df.filter("source_file LIKE '%may%'").select(
        "doc_number", "released_on", "reason"
    )
    assert values(may_df) == [
        ("O1", None, "unknown_item"),
        ("T1", date(2023, 6, 2), None),
    ]
    assert copies["content"] == 2 * (NUM_BILLS + 2) + (NUM_BILLS + 1)


def test_edge_case_documents_carry_over_between_reloads(spark, tmp_path):
    tea = bill("", item="Tea_5")
    missing_item = bill("N1", item=None)
    orphan = tea[1:]
    header_only = bill("E1")[:1]
    invalid_rate = bill("J1", "junk", "Tea_5")
    rows = ledger_rows(may=[orphan, tea, tea, missing_item, header_only, invalid_rate])
    data_dir = write_tables(
        tmp_path, ledger_rows=[*rows, rows[2]], book_masters=RELOADED_MASTER_ENTRIES
    )
    documents_df = release.release_held_documents(spark, data_dir, batches=2)
    expected = [
        (2, None, date(2023, 6, 2), 10, None),
        (4, None, date(2023, 6, 2), 5, None),
        (6, "N1", None, None, "unknown_item"),
        (8, "E1", date(2023, 6, 1), 0, None),
        (9, "J1", None, None, "bad_amount"),
    ]
    assert_same_rows(documents_df.drop("source_file", "doc_kind", "party_id"), expected)


def test_new_vouchers_are_written_directly_to_outbox(spark, tmp_path, copies):
    data_dir = write_ledger_exports(
        tmp_path, may=[bill("B1"), bill("B2", "7"), bill("C1")]
    )
    actions = Counter(
        action for (action,) in values(posting.ledger_sync(spark, data_dir), "action")
    )
    assert actions == {"created": NUM_BILLS + 1, "unchanged": 1, "amended": 1}
    assert copies["body"] == (NUM_BILLS + 3) + (NUM_BILLS + 1)


def test_sync_reads_previous_requests_twice_and_materializes_actions_once(
    spark, tmp_path, monkeypatch
):
    def run_sync(name: str, **files: list):
        rows = ledger_rows(**files)
        data_dir = write_tables(
            tmp_path / name,
            ledger_rows=[*rows, rows[0]],
            book_masters=RELOADED_MASTER_ENTRIES,
        )
        return posting.ledger_sync(spark, data_dir, output_dir=str(tmp_path), batches=1)

    run_sync("first", april=[bill("B1"), bill("B2", "0"), bill("")])
    previous_files = {
        file.as_uri() for file in files_under(tmp_path / "rehearsal_outcomes")
    }
    stored_dfs, original_store = [], workspace._store

    def record_and_store(df, *args, **kwargs):
        stored_dfs.append(df)
        return original_store(df, *args, **kwargs)

    monkeypatch.setattr(workspace, "_store", record_and_store)
    may = [
        bill("B1", "7"),
        bill("B2"),
        bill("B2"),
        bill(""),
        bill("B3"),
        bill("B4", item=None),
    ]
    assert values(
        run_sync("second", may=may), "header_pos", "action", "http_status", "difference"
    ) == [
        (1, "amended", None, 2),
        (3, "created", 201, 0),
        (5, "unchanged", None, 0),
        (7, "refused", 400, None),
        (9, "created", 201, 0),
    ]
    assert sum(not previous_files.isdisjoint(df.inputFiles()) for df in stored_dfs) == 2
    assert sum("action" in df.columns for df in stored_dfs) == 1


def test_stores_both_versions_only_for_amended_vouchers(spark, tmp_path, copies):
    changes_df = posting.amendment_details(
        spark, write_ledger_exports(tmp_path, may=[bill("B1"), bill("B2", "7")])
    )
    assert values(changes_df, "doc_number", "change", "difference") == [
        ("B2", "rate", 2)
    ]
    assert copies["created_content"] == 1
