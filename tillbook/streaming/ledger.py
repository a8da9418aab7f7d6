"""Live tables for accounting data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.functions.dates import truncate_date
from tillbook.operators.ledger.attempts import hourly_outcomes
from tillbook.operators.ledger.layouts import LAYOUTS, Accounts, Layout
from tillbook.operators.ledger.segments import segment
from tillbook.operators.ledger.validation import validate_rows
from tillbook.sinks.documents import append_documents, read_documents
from tillbook.sinks.stored_table import deduplicate_across_batches
from tillbook.streaming.live import LiveTable, build_merged_live_table
from tillbook.workspace import materialize


def live_documents(
    ledger_rows: DataFrame,
    masters: DataFrame,
    folder: str,
    layouts: Sequence[Layout] = LAYOUTS,
    accounts: Accounts = Accounts(),
) -> LiveTable:
    """Build nested documents from ledger files that arrive complete, ignoring redelivered files."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_rows = deduplicate_across_batches(
            batch, "source_file", f"{folder}/files", batch_id
        )
        # A file may also be duplicated within a single batch.
        validated = validate_rows(
            segment(new_rows, layouts), masters, accounts
        ).distinct()
        append_documents(
            materialize(validated, "checked-rows"), batch, folder, accounts, batch_id
        )

    spark = ledger_rows.sparkSession
    return LiveTable(
        ledger_rows, folder, process_batch, read=lambda: read_documents(spark, folder)
    )


def live_posting_health(
    posting_log: DataFrame, folder: str, granularity: str = "day"
) -> LiveTable:
    """Count deduplicated posting attempts by outcome, per document kind and hour.

    Duplicates share a timestamp, so they land in the same partition of the stored attempts table.
    """
    attempts = posting_log.select(
        "attempt_id", "doc_kind", "attempted_at", "http_status"
    )
    partition_key = truncate_date("attempted_at", granularity)
    return build_merged_live_table(
        attempts, folder, partition_key, lambda df: df.distinct(), hourly_outcomes
    )
