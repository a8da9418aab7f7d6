"""Document posting jobs. The default sender does a dry run; pass a real sender to post."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import storage
from tillbook.operators.ledger import attempts
from tillbook.operators.ledger.amendments import (
    AMENDMENT_SCHEMA,
    itemize_changes,
    find_withdrawn_documents,
)
from tillbook.operators.ledger.attempts import DOC_NUMBER_KEYS
from tillbook.operators.ledger.documents import API_FIELD_RENAMES, document_bodies
from tillbook.operators.ledger.identity import (
    KEY_COLUMN,
    difference,
    fingerprint_documents,
)
from tillbook.operators.ledger.layouts import LAYOUTS, Accounts, Layout
from tillbook.operators.ledger.segments import filter_by_layouts, segment
from tillbook.operators.ledger.validation import (
    DOCUMENT_KEYS,
    validate_rows,
    document_totals,
    headers_with_reasons,
    filter_by_doc_numbers,
)
from tillbook.operators.relational import key_ranges
from tillbook.plans.inputs import Tables
from tillbook.plans.ledger.conversion import DEFAULT_ACCOUNTS, checked_rows
from tillbook.schemas import TEXT, make_schema
from tillbook.sinks.journal import Journal, record_amendments
from tillbook.sinks.pacing import RateLimit
from tillbook.sinks.posting import AMENDED, post, sync
from tillbook.sinks.reports import read_report, write_report
from tillbook.sinks.senders import Sender, rehearse
from tillbook.sinks.stored_table import append_new
from tillbook.workspace import (
    ZSTD_WRITE_OPTIONS,
    materialize,
    resolve_output_root,
    run_concurrently,
    make_scratch_path,
    working_space,
)

log = logging.getLogger(__name__)

# A DataFrame of ``doc_kind`` and ``doc_number``, the path to a saved one, or a sequence of numbers.
DocumentNumbers = DataFrame | str | Sequence[str]


def _get_journal_path(output: str, sender: Sender) -> str:
    """Return the journal path. Dry runs use their own so real runs do not treat them as posted."""
    if sender is not rehearse:
        return f"{output}/posting_outcomes"
    log.warning("This is a rehearsal: nothing is sent, and the answers are made up.")
    return f"{output}/rehearsal_outcomes"


def _get_output_name(sender: Sender, name: str) -> str:
    """Prefix dry-run output names so they never overwrite or append to real outputs."""
    return f"rehearsal_{name}" if sender is rehearse else name


def _record_amendments(edited: DataFrame, output: str, sender: Sender) -> None:
    record_amendments(edited, f"{output}/{_get_output_name(sender, 'amendments')}")


def _record_withdrawals(
    rows: DataFrame,
    layouts: Sequence[Layout],
    journal_path: str,
    output: str,
    sender: Sender,
) -> None:
    """Idempotently record previously posted documents now missing from these layouts' exports."""
    posted = Journal.resumed(rows.sparkSession, journal_path).accepted()
    if not posted.isEmpty():
        withdrawn = find_withdrawn_documents(
            posted, filter_by_layouts(rows, layouts), segment(rows, layouts)
        )
        append_new(
            withdrawn,
            f"{output}/{_get_output_name(sender, 'withdrawals')}",
            [KEY_COLUMN],
        )


def _resolve_document_numbers(
    spark: SparkSession, numbers: DocumentNumbers, layouts: Sequence[Layout]
) -> DataFrame:
    """Return distinct (kind, number) pairs. Plain numbers expand to every kind in ``layouts``."""
    schema = make_schema(doc_kind=TEXT, doc_number=TEXT)
    if isinstance(numbers, str):
        if not storage.exists(spark, numbers):
            raise FileNotFoundError(numbers)
        numbers = read_report(spark, numbers, schema)
    elif not isinstance(numbers, DataFrame):
        kinds = {layout.kind for layout in layouts}
        numbers = spark.createDataFrame(list(product(kinds, numbers)), schema)
    return materialize(
        numbers.select(*DOC_NUMBER_KEYS).dropna().distinct(), "listed-numbers"
    )


def _prepare_documents(
    rows: DataFrame,
    masters: DataFrame,
    layouts: Sequence[Layout],
    accounts: Accounts,
    doc_numbers: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return valid documents with identity and body, plus all rows with validation results."""
    segments = materialize(segment(rows, layouts), "segments")

    def validate() -> DataFrame:
        validated = validate_rows(segments, masters, accounts)
        validated = materialize(validated, "checked-rows", options=ZSTD_WRITE_OPTIONS)
        return (
            validated
            if doc_numbers is None
            else materialize(filter_by_doc_numbers(validated, doc_numbers), "listed")
        )

    validated, identities = run_concurrently(
        rows.sparkSession, validate, lambda: fingerprint_documents(segments)
    )
    bodies = document_bodies(validated, accounts, API_FIELD_RENAMES).select(
        *DOCUMENT_KEYS, "body"
    )
    return identities.join(bodies, DOCUMENT_KEYS), validated


def _load_postable_documents(
    tables: Tables,
    layouts: Sequence[Layout],
    accounts: Accounts,
    numbers: DocumentNumbers | None,
) -> DataFrame:
    doc_numbers = (
        None
        if numbers is None
        else _resolve_document_numbers(tables.spark, numbers, layouts)
    )
    return _prepare_documents(
        tables["ledger_rows"], tables["book_masters"], layouts, accounts, doc_numbers
    )[0]


def post_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    layouts: Sequence[Layout] = LAYOUTS,
    numbers: DocumentNumbers | None = None,
    sender: Sender = rehearse,
    pace: RateLimit = RateLimit(),
    accounts: Accounts = DEFAULT_ACCOUNTS,
    output_dir: str | None = None,
    retry_failed: bool = False,
) -> DataFrame:
    """Post every valid document, store each response and write the failed document numbers.

    ``layouts`` and ``numbers`` restrict the run to specific ledgers or documents. A document edited
    in its source file after the service accepted it is added to ``amendments`` instead of being
    resent. One deleted from its source file is added to ``withdrawals``.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_root(spark, output_dir)
    documents = _load_postable_documents(tables, layouts, accounts, numbers)
    journal_path = _get_journal_path(output, sender)
    _record_withdrawals(tables["ledger_rows"], layouts, journal_path, output, sender)
    outcomes = post(documents, sender, journal_path, pace, retry_failed=retry_failed)
    failed = outcomes.filter(~F.col("ok")).select(*DOC_NUMBER_KEYS).distinct()
    write_report(failed, output, _get_output_name(sender, "failed_numbers"))
    _record_amendments(outcomes.dropna(subset="edit_of"), output, sender)
    return outcomes.select(*DOCUMENT_KEYS, *DOC_NUMBER_KEYS, "http_status", "ok")


def _materialize_outcomes(
    outcomes: DataFrame, keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize each document's outcome, keeping the text values only for amendments."""
    text_cols = "party", "digest", "content", "created_content"
    amendment_cols = (
        F.when(F.col("action") == AMENDED, F.col(name)).alias(name)
        for name in text_cols
    )
    outcome_cols = (
        "action",
        "http_status",
        "created_file",
        "created_pos",
        "created_total",
    )
    return keep(
        outcomes.select(
            *DOCUMENT_KEYS, *DOC_NUMBER_KEYS, "total", *outcome_cols, *amendment_cols
        )
    )


def ledger_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    layouts: Sequence[Layout] = LAYOUTS,
    sender: Sender = rehearse,
    pace: RateLimit = RateLimit(retries=3),
    accounts: Accounts = DEFAULT_ACCOUNTS,
    output_dir: str | None = None,
    retry_failed: bool = False,
    batches: int = 2,
) -> DataFrame:
    """Create each voucher in the books once, deduplicating repeat exports, and report its edits.

    A voucher is keyed by kind, party and number. The first document the service accepts creates it,
    and any later one with a different date, adjustment or lines is added to ``amendments``. If its
    source file is re-exported and no file contains the voucher, it is added to ``withdrawals``.
    Files are split into ``batches`` in name order, and each batch is processed as a separate run.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_root(spark, output_dir)
    rows = filter_by_layouts(tables["ledger_rows"], layouts)
    journal_path = _get_journal_path(output, sender)
    _record_withdrawals(rows, layouts, journal_path, output, sender)

    def sync_batch(batch_rows: DataFrame) -> DataFrame:
        with working_space(spark, "synced") as keep:
            documents, _ = _prepare_documents(
                batch_rows, tables["book_masters"], layouts, accounts
            )
            outcomes = _materialize_outcomes(
                sync(documents, sender, journal_path, pace, retry_failed), keep
            )
            _record_amendments(
                outcomes.filter(F.col("action") == AMENDED), output, sender
            )
            outcome_cols = (
                "action",
                "http_status",
                "created_file",
                "created_pos",
                difference(),
            )
            return outcomes.select(
                *DOCUMENT_KEYS, *DOC_NUMBER_KEYS, "total", *outcome_cols
            )

    results = [
        sync_batch(rows.filter(in_batch))
        for in_batch in key_ranges(rows, "source_file", batches)
    ]
    return reduce(DataFrame.union, results)


def amendment_details(
    spark: SparkSession,
    data_dir: str,
    *,
    amendments_dir: str | None = None,
    layouts: Sequence[Layout] = LAYOUTS,
    accounts: Accounts = DEFAULT_ACCOUNTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each amendment's line-level changes as corrections to apply to the books.

    ``amendments_dir`` is the ``amendments`` directory of any posting or release job. If omitted,
    amendments come from a dry run of :func:`ledger_sync`. The written report also includes a
    ``digest`` column, which distinguishes successive edits at the same source location.
    """
    if amendments_dir is None:
        dry_run_dir = make_scratch_path(spark, "rehearsal")
        ledger_sync(
            spark,
            data_dir,
            layouts=layouts,
            accounts=accounts,
            output_dir=dry_run_dir,
            batches=1,
        )
        amendments_dir = f"{dry_run_dir}/{_get_output_name(rehearse, 'amendments')}"
    changes = itemize_changes(
        spark.read.schema(AMENDMENT_SCHEMA).parquet(amendments_dir)
    )
    return write_report(
        changes, resolve_output_root(spark, output_dir), "amendment_details"
    ).drop("digest")


def resume_posting(
    spark: SparkSession,
    data_dir: str,
    *,
    layouts: Sequence[Layout] = LAYOUTS,
    numbers: DocumentNumbers | None = None,
    sender: Sender = rehearse,
    pace: RateLimit = RateLimit(),
    accounts: Accounts = DEFAULT_ACCOUNTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Post documents, skipping those that the posting log shows as accepted.

    Posting runs in two passes. The first stops after one wave of requests, and the second resumes
    from the stored outcomes alone, exactly as a restart after an interruption does.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_root(spark, output_dir)
    postable = _load_postable_documents(tables, layouts, accounts, numbers)
    journal_path = _get_journal_path(output, sender)
    documents = materialize(
        attempts.with_earlier_attempts(postable, tables["posting_log"]), "bodies"
    )
    pending = documents.filter(~F.col("accepted"))
    post(pending, sender, journal_path, replace(pace, min_waves=2), max_waves=1)
    outcomes = post(pending, sender, journal_path, pace)
    _record_amendments(outcomes.dropna(subset="edit_of"), output, sender)

    is_skipped = F.col("accepted")
    return documents.join(
        outcomes.select(*DOCUMENT_KEYS, "http_status"), DOCUMENT_KEYS, "left"
    ).select(
        *DOCUMENT_KEYS,
        *DOC_NUMBER_KEYS,
        "earlier_attempts",
        F.when(is_skipped, "skipped").otherwise("sent").alias("action"),
        F.when(~is_skipped, F.col("http_status")).alias("http_status"),
    )


def post_replay_list(
    spark: SparkSession,
    data_dir: str,
    *,
    layouts: Sequence[Layout] = LAYOUTS,
    numbers: DocumentNumbers | None = None,
    whole: bool = False,
    sender: Sender = rehearse,
    pace: RateLimit = RateLimit(),
    accounts: Accounts = DEFAULT_ACCOUNTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Post the documents on a replay list, report each number's outcome, and write the next list.

    The list is ``numbers``, defaulting to those the posting log shows as never accepted. ``whole``
    ignores the list and posts the layouts in full. Previously accepted documents are not resent.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_root(spark, output_dir)
    if numbers is None:
        numbers = attempts.never_accepted(tables["posting_log"])
    doc_numbers = None if whole else _resolve_document_numbers(spark, numbers, layouts)
    rows = tables["ledger_rows"]
    masters = tables["book_masters"]
    documents, validated = _prepare_documents(
        rows, masters, layouts, accounts, doc_numbers
    )
    outcomes = post(
        documents, sender, _get_journal_path(output, sender), pace, retry_failed=True
    )
    _record_amendments(outcomes.dropna(subset="edit_of"), output, sender)

    headers = headers_with_reasons(validated)
    report = attempts.replay_outcomes(
        _resolve_document_numbers(spark, headers, layouts) if whole else doc_numbers,
        sent=outcomes.withColumn("total", F.coalesce("created_total", "total")),
        rejected=headers.dropna(subset="reason"),
    )
    report = materialize(report, "replay-outcomes")
    unposted = report.filter(F.col("outcome") != "posted").select(*DOC_NUMBER_KEYS)
    write_report(unposted, output, _get_output_name(sender, "replay_list"))
    return report


def posting_failures(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the numbers attempted but never accepted, and write them as the next replay list."""
    failures = attempts.never_accepted(Tables(spark, data_dir)["posting_log"])
    failures = materialize(failures, "failures")
    write_report(
        failures.select(*DOC_NUMBER_KEYS),
        resolve_output_root(spark, output_dir),
        "replay_list",
    )
    return failures


def posting_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each document number's count in the books against its count in the ledgers."""
    tables = Tables(spark, data_dir)
    return attempts.reconcile_postings(
        document_totals(checked_rows(tables)), tables["posting_log"]
    )
