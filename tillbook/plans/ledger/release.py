"""Hold documents until the names they reference exist in the master data.

The state directory contains the ``names`` loaded so far, the ``released`` document records and
their JSON Lines in ``documents``, each partitioned by run. It also lists the documents still
``held`` and stores their rows under ``waiting``, so they remain available without their source
exports. A run is committed by its completion marker. An interrupted run is retried with the same
run number.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook import storage
from tillbook.operators.ledger import holds
from tillbook.operators.ledger.attempts import DOC_NUMBER_KEYS
from tillbook.operators.ledger.documents import assemble_documents, json_body
from tillbook.operators.ledger.identity import (
    IDENTITY_SCHEMA,
    KEY_COLUMN,
    select_created_versions,
    detect_edits,
    fingerprint_documents,
)
from tillbook.operators.ledger.layouts import LAYOUTS, Accounts, Layout
from tillbook.operators.ledger.segments import segment
from tillbook.operators.ledger.validation import DOCUMENT_KEYS, validate_rows, rejects
from tillbook.operators.relational import key_ranges, lookup, pick
from tillbook.plans.inputs import Tables
from tillbook.plans.ledger.conversion import DEFAULT_ACCOUNTS
from tillbook.schemas import DATE, TABLE_SCHEMAS, TEXT, make_schema
from tillbook.sinks.journal import record_amendments
from tillbook.sinks.stored_table import deduplicate_across_batches
from tillbook.workspace import (
    ZSTD_WRITE_OPTIONS,
    materialize,
    resolve_output_root,
    run_concurrently,
    working_space,
)

_RELEASED_SCHEMA = StructType(
    [*IDENTITY_SCHEMA, *make_schema(released_on=DATE, party_id=TEXT)]
)

# Documents from different exports can share a file name and position, so rows carried over to a
# later run use their document's key as ``source_file``. This column holds the ``source_file`` value
# that joins a document to its rows.
_FILED_UNDER_COL = "filed_under"
_LOCATION_KEY = [_FILED_UNDER_COL, "header_pos"]


@dataclass(frozen=True)
class _ReleaseRun:
    spark: SparkSession
    folder: str
    number: int

    def own(self, name: str) -> str:
        return f"{self.folder}/{name}/batch={self.number}"

    def stored(
        self, name: str, schema: StructType, with_own: bool = False
    ) -> DataFrame:
        paths = (
            f"{self.folder}/{name}/batch={n}" for n in range(self.number + with_own)
        )
        return self.spark.read.schema(schema).parquet(*paths)

    def left_waiting(self, name: str, schema: StructType) -> DataFrame:
        """Read the previous run's state. Two paths alternate so a failed run cannot corrupt it."""
        paths = (
            [f"{self.folder}/waiting/{(self.number - 1) % 2}/{name}"]
            if self.number
            else []
        )
        return self.spark.read.schema(schema).parquet(*paths)

    def hand_on(self, name: str, rows: DataFrame) -> DataFrame:
        path = f"{self.folder}/waiting/{self.number % 2}/{name}"
        rows.write.parquet(path, mode="overwrite", **ZSTD_WRITE_OPTIONS)
        return self.spark.read.schema(rows.schema).parquet(path)


def reload_names(
    segments: DataFrame,
    entries: DataFrame,
    state_dir: str,
    accounts: Accounts = DEFAULT_ACCOUNTS,
    identities: DataFrame | None = None,
    batches: int = 1,
) -> DataFrame:
    """Append full days of ``entries`` to the master data and release documents that become valid.

    Days already loaded are skipped. Documents are deduplicated by content, so a re-exported one is
    neither held nor released twice. A held document is replaced by a corrected export with the same
    file and number, whereas an edit to a released one is only recorded in ``amendments``.
    Returns the released and held documents from all runs. Calls with the same ``segments`` can
    reuse materialized ``identities``.

    Days are split into ``batches``, each processed as a separate run. The exports do not change
    between batches, so each run continues from the previous run's pending documents and rows.
    """
    spark = segments.sparkSession
    num_finished = storage.count_matches(spark, f"{state_dir}/finished/*")
    needs_diff = True
    with working_space(spark, "holds") as keep:
        incoming = (
            _materialize_identities(segments) if identities is None else identities
        )
        for run_number, in_batch in enumerate(
            key_ranges(entries, "exported_on", batches), num_finished
        ):
            run = _ReleaseRun(spark, state_dir, run_number)
            with working_space(spark, "places") as keep_locations:
                masters = _append_new_names(run, entries.filter(in_batch))
                if needs_diff:
                    unreleased, missing, moved = _diff_against_released(run, incoming)
                    edited = _record_edits(run, unreleased, missing)
                    candidates = unreleased.join(edited, KEY_COLUMN, "left_anti")
                    documents, rows = _get_pending_documents(run, candidates, segments)
                    new_locations = keep_locations(
                        moved.union(edited.select("edit_of", *DOCUMENT_KEYS))
                    )
                    # An edit may match a different document once this run has released it.
                    needs_diff = not edited.isEmpty()
                remaining = _release_valid_documents(
                    run, documents, rows, masters, accounts
                )
                documents, rows = _save_pending_documents(run, remaining, rows)
                held = _list_hold_reasons(run, documents, rows, masters, accounts)
            storage.touch(spark, f"{state_dir}/finished/{run.number}")

        released = run.stored("released", _RELEASED_SCHEMA, with_own=True)
        updated = lookup(
            released,
            new_locations.select(KEY_COLUMN, F.struct(*DOCUMENT_KEYS).alias("now")),
            [KEY_COLUMN],
        )
        updated = updated.withColumns(
            {name: F.coalesce(f"now.{name}", name) for name in DOCUMENT_KEYS}
        )
        report = updated.select(
            *DOCUMENT_KEYS, *DOC_NUMBER_KEYS, "released_on", "party_id", "total"
        )
        return keep(report.unionByName(held, allowMissingColumns=True))


def _append_new_names(run: _ReleaseRun, entries: DataFrame) -> DataFrame:
    """Store master data entries for days not yet loaded, and return the entries from all runs."""
    new_entries = deduplicate_across_batches(
        entries, "exported_on", f"{run.folder}/reloads", run.number
    )
    new_entries.write.parquet(run.own("names"), mode="overwrite")
    return run.stored("names", TABLE_SCHEMAS["book_masters"], with_own=True)


def _materialize_identities(segments: DataFrame) -> DataFrame:
    return materialize(
        fingerprint_documents(segments), "offered", options=ZSTD_WRITE_OPTIONS
    )


def _diff_against_released(
    run: _ReleaseRun, incoming: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return unreleased documents, released ones missing from ``incoming``, and changed locations.

    Only keys and locations are compared, so the content of documents in both is never shuffled.
    """
    released = run.stored("released", _RELEASED_SCHEMA)
    locations = incoming.select(KEY_COLUMN, *DOCUMENT_KEYS)
    if not run.number:
        return incoming, released.limit(0), locations.limit(0)
    joined = locations.join(
        released.select(KEY_COLUMN, F.struct(*DOCUMENT_KEYS).alias("was")),
        KEY_COLUMN,
        "full",
    )
    changes = materialize(
        joined.filter(~F.col("was").eqNullSafe(F.struct(*DOCUMENT_KEYS))), "changes"
    )
    unreleased = pick(
        incoming, changes.filter(F.isnull("was")).select(*DOCUMENT_KEYS), DOCUMENT_KEYS
    )
    missing = pick(
        released,
        changes.filter(F.isnull("header_pos")).select(KEY_COLUMN),
        [KEY_COLUMN],
    )
    return (
        materialize(unreleased, "unreleased", options=ZSTD_WRITE_OPTIONS),
        missing,
        changes.dropna().select(KEY_COLUMN, *DOCUMENT_KEYS),
    )


def _record_edits(
    run: _ReleaseRun, unreleased: DataFrame, missing: DataFrame
) -> DataFrame:
    """Detect edits to released documents and record them as amendments."""
    not_held = unreleased.join(
        run.left_waiting("documents", IDENTITY_SCHEMA), KEY_COLUMN, "left_anti"
    )
    edit_pairs = materialize(detect_edits(not_held, missing), "edits")
    edited = materialize(pick(unreleased, edit_pairs, [KEY_COLUMN]), "edited")
    originals = select_created_versions(
        run.stored("released", _RELEASED_SCHEMA), F.col(KEY_COLUMN).alias("edit_of")
    )
    record_amendments(pick(originals, edited, ["edit_of"]), f"{run.folder}/amendments")
    return edited


def _get_pending_documents(
    run: _ReleaseRun, candidates: DataFrame, segments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the documents pending release and their rows."""
    candidates = candidates.withColumn(_FILED_UNDER_COL, F.col("source_file"))
    if not run.number:
        return candidates, segments.dropna(subset="header_pos")
    held = run.left_waiting("documents", IDENTITY_SCHEMA)
    replaced_keys = (
        detect_edits(candidates, held, DOC_NUMBER_KEYS)
        .select("edit_of")
        .union(candidates.select(KEY_COLUMN))
    )
    carried_over = held.join(
        replaced_keys.toDF(KEY_COLUMN), KEY_COLUMN, "left_anti"
    ).withColumn(_FILED_UNDER_COL, F.col(KEY_COLUMN))
    documents = materialize(
        carried_over.unionByName(candidates), "waiting", options=ZSTD_WRITE_OPTIONS
    )

    rows = segments.unionByName(run.left_waiting("rows", segments.schema))
    return documents, materialize(_get_document_rows(documents, rows), "waiting-rows")


def _get_document_rows(
    documents: DataFrame, rows: DataFrame, *columns: str
) -> DataFrame:
    locations = documents.select(*_LOCATION_KEY, *columns).withColumnRenamed(
        _FILED_UNDER_COL, "source_file"
    )
    return pick(rows, locations, DOCUMENT_KEYS)


def _release_valid_documents(
    run: _ReleaseRun,
    documents: DataFrame,
    rows: DataFrame,
    masters: DataFrame,
    accounts: Accounts,
) -> DataFrame:
    """Release documents that are valid as of any master data reload, and return the rest."""
    validated = holds.validate_at_release(
        rows, holds.release_dates(rows, masters), masters, accounts
    )
    valid = assemble_documents(
        materialize(validated, "checked", options=ZSTD_WRITE_OPTIONS)
    )
    valid = documents.join(
        valid.withColumnRenamed("source_file", _FILED_UNDER_COL), _LOCATION_KEY
    )
    columns = (
        *IDENTITY_SCHEMA.names,
        "header.released_on",
        "header.party_id",
        _FILED_UNDER_COL,
        json_body(accounts),
    )
    valid = materialize(valid.select(*columns), "valid", options=ZSTD_WRITE_OPTIONS)
    records = valid.select(*_RELEASED_SCHEMA.names)
    run_concurrently(
        run.spark,
        lambda: records.write.parquet(
            run.own("released"), mode="overwrite", **ZSTD_WRITE_OPTIONS
        ),
        lambda: valid.select("body").write.mode("overwrite").text(run.own("documents")),
    )
    return pick(
        documents,
        documents.select(*_LOCATION_KEY).join(valid, _LOCATION_KEY, "left_anti"),
        _LOCATION_KEY,
    )


def _save_pending_documents(
    run: _ReleaseRun, documents: DataFrame, rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Save documents and their rows for the next run; return both with their original join keys."""
    documents = run.hand_on("documents", documents)
    rekeyed_cols = {
        "source_file": F.col(KEY_COLUMN),
        _FILED_UNDER_COL: F.col("source_file"),
    }
    rows = run.hand_on(
        "rows",
        _get_document_rows(documents, rows, KEY_COLUMN)
        .withColumns(rekeyed_cols)
        .drop(KEY_COLUMN),
    )
    return documents, rows.withColumn("source_file", F.col(_FILED_UNDER_COL)).drop(
        _FILED_UNDER_COL
    )


def _list_hold_reasons(
    run: _ReleaseRun,
    documents: DataFrame,
    rows: DataFrame,
    masters: DataFrame,
    accounts: Accounts,
) -> DataFrame:
    """Write and return the hold reason for each document."""
    reasons = rejects(validate_rows(rows, masters, accounts))
    reasons = reasons.withColumnsRenamed(
        {"source_file": _FILED_UNDER_COL, "row_pos": "header_pos"}
    )
    held = documents.join(reasons, _LOCATION_KEY, "left").select(
        *DOCUMENT_KEYS, *DOC_NUMBER_KEYS, "reason"
    )
    held.write.parquet(f"{run.folder}/held", mode="overwrite")
    return run.spark.read.schema(held.schema).parquet(f"{run.folder}/held")


def release_held_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    layouts: Sequence[Layout] = LAYOUTS,
    accounts: Accounts = DEFAULT_ACCOUNTS,
    output_dir: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Release each document at the first master data reload that makes it valid.

    Reloads are processed in ``batches``, oldest first. Released documents keep the IDs from the
    reload that released them, and documents still held include a hold reason.
    """
    tables = Tables(spark, data_dir)
    state_dir = f"{resolve_output_root(spark, output_dir)}/holds"
    segments = materialize(segment(tables["ledger_rows"], layouts), "segments")
    masters = tables["book_masters"]
    identities = _materialize_identities(segments)
    return reload_names(segments, masters, state_dir, accounts, identities, batches)
