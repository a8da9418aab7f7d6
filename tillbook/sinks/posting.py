"""Determine which documents have not been posted to the accounting service and send them.

Documents are rows from ``identity.fingerprint_documents`` with a ``body`` column. They are
identified by their ledger text, so re-exporting, moving or renaming a ledger, or reloading the name
lists, never causes a duplicate send. A rejection or sender error is recorded as that document's
outcome and does not fail the run. A restarted run resumes from the outcomes in its journal.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.measures import null_to_zero
from tillbook.operators.ledger.identity import (
    IDENTITY_SCHEMA,
    KEY_COLUMN,
    VOUCHER_KEYS,
    select_created_versions,
    hash_fields,
    detect_edits,
)
from tillbook.operators.ledger.validation import DOCUMENT_KEYS
from tillbook.operators.relational import (
    first_per_key,
    lookup,
    build_duplicate_splitter,
)
from tillbook.sinks.journal import Journal, summarize_outcomes
from tillbook.sinks.pacing import RateLimit
from tillbook.sinks.senders import Sender
from tillbook.workspace import ZSTD_WRITE_OPTIONS, materialize

CREATED = "created"
REFUSED = "refused"
UNCHANGED = "unchanged"
AMENDED = "amended"

_ROUND_GROWTH_FACTOR = 16


def _select_due_documents(documents: DataFrame, retry_failed: bool) -> DataFrame:
    is_due = F.col("ok").isNull() | (F.lit(retry_failed) & ~F.col("ok"))
    return documents.filter(is_due).withColumn("attempt", null_to_zero("attempt") + 1)


def post(
    documents: DataFrame,
    sender: Sender,
    journal_dir: str,
    pace: RateLimit = RateLimit(),
    max_waves: int | None = None,
    retry_failed: bool = False,
) -> DataFrame:
    """Send each document with no outcome yet, including duplicate numbers; return all outcomes.

    An edit of an accepted document is not sent. It inherits that document's outcome, along with its
    position, total and content from ``select_created_versions``. ``max_waves`` stops the run early
    and leaves the remaining documents for the next run. ``retry_failed`` also resends documents
    whose latest outcome is a failure.
    """
    journal = Journal.resumed(documents.sparkSession, journal_dir)
    documents = materialize(documents, "documents")
    # After a killed run, the journal may hold both the output and the receipts of completed tasks.
    accepted = journal.accepted().dropDuplicates([KEY_COLUMN])
    originals = select_created_versions(accepted, F.col(KEY_COLUMN).alias("edit_of"))
    edited = materialize(
        detect_edits(documents, accepted).join(originals, "edit_of"), "edits"
    )
    unedited = documents.join(edited, KEY_COLUMN, "left_anti").join(
        journal.outcomes(), KEY_COLUMN, "left"
    )
    journal.send(
        _select_due_documents(unedited, retry_failed), sender, pace, max_waves=max_waves
    )

    keyed = documents.drop("body").join(edited, KEY_COLUMN, "left")
    keyed = keyed.withColumn("request_key", F.coalesce("edit_of", KEY_COLUMN))
    return keyed.join(
        journal.outcomes().withColumnRenamed(KEY_COLUMN, "request_key"), "request_key"
    )


def sync(
    documents: DataFrame,
    sender: Sender,
    journal_dir: str,
    pace: RateLimit = RateLimit(),
    retry_failed: bool = False,
) -> DataFrame:
    """Create each voucher once and return every document with its ``action``.

    A voucher's documents are sent in source order and marked ``REFUSED`` until one is ``CREATED``.
    The rest, in this or any later run, are skipped. They are marked ``UNCHANGED`` or ``AMENDED``
    based on their content, and carry the created document's columns from
    ``select_created_versions``. A document without a number is treated as a separate voucher.

    Only vouchers with multiple documents or existing journal entries need to be compared. A new
    voucher with a single document is sent directly, and its result comes from its journal entry.
    The journal is append-only, so the prior entries needed for comparison are extracted only once.
    """
    journal = Journal.resumed(documents.sparkSession, journal_dir)
    documents, prior_entries = (
        materialize(documents, "documents", options=ZSTD_WRITE_OPTIONS),
        journal.entries(),
    )
    # Match unnumbered documents by digest, because their key depends on which duplicates exist.
    split_duplicates = build_duplicate_splitter(
        _voucher_key_or_default("digest"), documents, prior_entries
    )
    duplicate_docs, unique_docs = split_duplicates(documents)
    duplicate_docs = _with_voucher_key(duplicate_docs)

    def select_duplicate_entries(entries: DataFrame) -> DataFrame:
        if not entries.inputFiles():
            return entries.limit(0)
        return materialize(
            split_duplicates(entries)[0],
            "contested-entries",
            options=ZSTD_WRITE_OPTIONS,
        )

    def read_new_entries() -> DataFrame:
        return select_duplicate_entries(journal.entries_since(prior_entries))

    history = select_duplicate_entries(prior_entries)
    due_docs = _select_due_documents(
        _with_outcome(_exclude_created_vouchers(duplicate_docs, history), history),
        retry_failed,
    )
    new_entries = _send_in_rounds(
        due_docs, unique_docs, journal, read_new_entries, sender, pace
    )

    duplicate_results = _with_posting_status(
        duplicate_docs.drop("body"), history.unionByName(new_entries)
    )
    unique_results = _with_voucher_key(
        split_duplicates(journal.entries_since(prior_entries))[1]
    )
    if extra_cols := [
        name
        for name in documents.drop("body").columns
        if name not in IDENTITY_SCHEMA.names
    ]:
        unique_results = unique_results.join(
            unique_docs.select(KEY_COLUMN, *extra_cols), KEY_COLUMN
        )
    results = duplicate_results.unionByName(
        select_created_versions(unique_results, "*")
    )

    is_refused = F.col("ok").eqNullSafe(False)
    is_original = F.expr("source_file = created_file AND header_pos = created_pos")
    action = (
        F.when(is_refused, REFUSED)
        .when(F.col("ok") & is_original, CREATED)
        .when(F.col("content") == F.col("created_content"), UNCHANGED)
        .otherwise(AMENDED)
    )
    classified = results.withColumn("action", action)
    keep_conditions = {
        name: ~is_refused for name in classified.columns if name.startswith("created_")
    }
    keep_conditions["http_status"] = F.col("action").isin(CREATED, REFUSED)
    return classified.withColumns(
        {
            name: F.when(condition, F.col(name))
            for name, condition in keep_conditions.items()
        }
    )


def _send_in_rounds(
    due_docs: DataFrame,
    unique_docs: DataFrame,
    journal: Journal,
    read_new_entries: Callable[[], DataFrame],
    sender: Sender,
    pace: RateLimit,
) -> DataFrame:
    """Send ``unique_docs`` once, and ``due_docs`` until each voucher is created or has none left.

    Return the last result of ``read_new_entries``.
    """
    due_docs = materialize(due_docs, "due", options=ZSTD_WRITE_OPTIONS)
    unique_requests = unique_docs.withColumns(
        {"voucher": F.col(KEY_COLUMN), "attempt": F.lit(1)}
    )
    # One of a voucher's first few documents is almost always accepted. Cap each round so that a
    # heavily duplicated voucher does not put all of its documents in one task.
    row_num = F.row_number().over(Window.partitionBy("voucher").orderBy(*DOCUMENT_KEYS))
    max_per_voucher = _ROUND_GROWTH_FACTOR
    while True:
        candidates = due_docs.withColumn("turn", row_num).filter(
            F.col("turn") <= max_per_voucher
        )
        outbox = candidates.unionByName(unique_requests, allowMissingColumns=True)
        journal.send(outbox, sender, pace, one_of="voucher")
        new_entries = read_new_entries()
        unsent = due_docs.join(candidates, DOCUMENT_KEYS, "left_anti")
        due_docs = materialize(
            _exclude_created_vouchers(unsent, new_entries),
            "due",
            options=ZSTD_WRITE_OPTIONS,
        )
        if due_docs.isEmpty():
            return new_entries
        unique_requests = unique_requests.limit(0)
        max_per_voucher = max_per_voucher * _ROUND_GROWTH_FACTOR


def _exclude_created_vouchers(documents: DataFrame, entries: DataFrame) -> DataFrame:
    created = _with_voucher_key(entries.filter("ok")).select("voucher").distinct()
    return lookup(documents, created, ["voucher"], "left_anti")


def _voucher_key_or_default(fallback_col: str) -> Column:
    return F.coalesce(
        F.when(F.col("doc_number").isNotNull(), hash_fields(*VOUCHER_KEYS)),
        fallback_col,
    )


def _with_voucher_key(documents: DataFrame) -> DataFrame:
    return documents.withColumn("voucher", _voucher_key_or_default(KEY_COLUMN))


def _get_created_documents(entries: DataFrame) -> DataFrame:
    originals = select_created_versions(
        _with_voucher_key(entries.filter("ok")), "voucher"
    )
    return first_per_key(originals, ["voucher"], ["created_file", "created_pos"])


def _with_outcome(documents: DataFrame, entries: DataFrame) -> DataFrame:
    join_keys = [*DOCUMENT_KEYS, "digest"]
    return documents.join(summarize_outcomes(entries, join_keys), join_keys, "left")


def _with_posting_status(documents: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each document to its outcome, if it was sent, and to its voucher's created document."""
    return lookup(
        _with_outcome(documents, entries), _get_created_documents(entries), ["voucher"]
    )
