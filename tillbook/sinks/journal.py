"""Journal of every request sent to the accounting service, with its document and outcome.

Documents are sent in batches ("waves"), and each wave's outcomes are persisted before the next
starts. Until then, each response is checkpointed as a receipt. A retried task reuses the failed
task's receipts, and the run after an interrupted one recovers them into the journal. A failure
therefore resends only the in-flight request on each connection, with the same request key.
"""

from __future__ import annotations

import posixpath
import sys
from collections.abc import Iterator, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tillbook import storage
from tillbook.operators.ledger.attempts import is_accepted
from tillbook.operators.ledger.identity import (
    IDENTITY_SCHEMA,
    KEY_COLUMN,
    VOUCHER_KEYS,
    difference,
)
from tillbook.operators.ledger.validation import DOCUMENT_KEYS
from tillbook.operators.relational import batch_number, last_per_key
from tillbook.schemas import TEXT, make_schema
from tillbook.sinks.pacing import RateLimit, with_rate_limit
from tillbook.sinks.receipts import SharedBackoff, ReceiptStore
from tillbook.sinks.senders import Request, Sender, rehearse
from tillbook.sinks.stored_table import append_new
from tillbook.workspace import ZSTD_WRITE_OPTIONS, materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OUTCOME_SCHEMA = make_schema(
    attempt=IntegerType(), http_status=IntegerType(), response_body=TEXT
)
_ENTRY_SCHEMA = StructType([*IDENTITY_SCHEMA, *_OUTCOME_SCHEMA])
_RECEIPTS, _BRAKES = "_receipts", "_brakes"


@dataclass(frozen=True)
class Journal:
    """An append-only Parquet log under ``path``. Only one run may write at a time."""

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        has_files = storage.count_matches(self.spark, f"{self.path}/part-*")
        if has_files and KEY_COLUMN not in self.spark.read.parquet(self.path).columns:
            raise ValueError(
                f"{self.path} has no document keys, so all would be posted again"
            )

    @classmethod
    def resumed(cls, spark: SparkSession, path: str) -> Journal:
        """Open the journal for sending, recovering the receipts of interrupted runs.

        Safe to interrupt at any point. Receipt directories are kept and marked once ingested.
        """
        journal = cls(spark, path)
        for wave in storage.list_matching_names(spark, f"{path}/{_RECEIPTS}/*"):
            folder = f"{path}/{_RECEIPTS}/{wave}"
            if not storage.exists(spark, marker_path := f"{folder}/_TAKEN"):
                receipts = spark.read.schema(_ENTRY_SCHEMA).parquet(
                    folder, recursiveFileLookup=True
                )
                append_new(
                    receipts.hint("rebalance"),
                    path,
                    [*DOCUMENT_KEYS, KEY_COLUMN, "attempt"],
                )
                storage.touch(spark, marker_path)
        return journal

    def entries(self) -> DataFrame:
        """Return all logged requests. Evaluating the result does not send any."""
        storage.make_folder(self.spark, self.path)
        return self._read(self.path)

    def entries_since(self, snapshot: DataFrame) -> DataFrame:
        """Return the requests logged since ``snapshot`` was obtained from :meth:`entries`."""
        seen_files = {posixpath.basename(file) for file in snapshot.inputFiles()}
        file_names = storage.list_matching_names(self.spark, f"{self.path}/part-*")
        return self._read(
            *(f"{self.path}/{name}" for name in file_names if name not in seen_files)
        )

    def _read(self, *paths: str) -> DataFrame:
        return (
            self.spark.read.schema(_ENTRY_SCHEMA)
            .parquet(*paths)
            .withColumn("ok", is_accepted())
        )

    def accepted(self) -> DataFrame:
        """Return the entries for successfully posted documents."""
        return self.entries().filter("ok")

    def outcomes(self, keys: Sequence[str] = (KEY_COLUMN,)) -> DataFrame:
        """Return each key's successful attempt, or its latest failure if none succeeded."""
        return summarize_outcomes(self.entries(), keys)

    def send(
        self,
        outbox: DataFrame,
        sender: Sender,
        pace: RateLimit,
        one_of: str = KEY_COLUMN,
        max_waves: int | None = None,
    ) -> None:
        """Send rows with the ``IDENTITY_SCHEMA`` columns, a ``body`` and an ``attempt`` number.

        Documents with the same ``one_of`` value are sent in source order until one is accepted;
        the rest are skipped. A dry run never calls the service, so it uses no receipts or shared
        backoff.
        """
        columns = (
            *IDENTITY_SCHEMA.names,
            "attempt",
            "body",
            F.col(one_of).alias("rivals"),
        )
        num_waves = pace.waves(outbox.count())
        if not num_waves:
            return
        outbox = outbox.select(*columns).withColumn(
            "wave", batch_number("rivals", num_waves)
        )
        if num_waves > 2:
            outbox = materialize(
                outbox.hint("rebalance", "wave"), "outbox", "wave", ZSTD_WRITE_OPTIONS
            )
        else:
            outbox = materialize(outbox, "outbox", options=ZSTD_WRITE_OPTIONS)

        def folder_context(make_folder, name: str):
            is_live = sender is not rehearse
            return (
                make_folder(self.spark, f"{self.path}/{name}")
                if is_live
                else nullcontext()
            )

        connections = pace.connections_on(self.spark.sparkContext.defaultParallelism)
        with folder_context(storage.temporary_folder, _BRAKES) as backoff_folder:
            for wave in range(num_waves)[:max_waves]:
                pending = outbox.filter(F.col("wave") == wave).drop("wave")
                pending = pending.repartition(connections, "rivals")
                pending = pending.sortWithinPartitions("rivals", *DOCUMENT_KEYS)
                with folder_context(storage.recovery_folder, _RECEIPTS) as wave_folder:
                    entries = _send_all(
                        pending, sender, pace, connections, wave_folder, backoff_folder
                    )
                    entries.write.parquet(
                        self.path, mode="append", **ZSTD_WRITE_OPTIONS
                    )


def summarize_outcomes(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute :meth:`Journal.outcomes` for the given entries."""
    return last_per_key(
        entries.select(*keys, "ok", *_OUTCOME_SCHEMA.names), keys, ["ok", "attempt"]
    )


def _send_all(
    due: DataFrame,
    sender: Sender,
    pace: RateLimit,
    connections: int,
    wave_folder: str | None,
    brake_folder: str | None,
) -> DataFrame:
    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        connection_id = TaskContext.get().partitionId()
        accepted_group = None
        receipts = ReceiptStore(wave_folder, connection_id) if wave_folder else None
        shared_backoff = SharedBackoff(brake_folder) if brake_folder else None
        send_with_retries = with_rate_limit(
            sender, pace, connection_id, connections, shared_backoff
        )

        def get_response(
            request: Request, batch: pa.RecordBatch, row_index: int
        ) -> tuple[int | None, str]:
            if not receipts:
                return send_with_retries(request)
            if not (response := receipts.answer_to(request.key)):
                response = send_with_retries(request)
                receipts.keep(
                    request.key, _to_entry_batch(batch, {row_index: response})
                )
            return response

        for batch in batches:
            responses = {}
            columns = (
                batch[name].to_pylist()
                for name in ("rivals", KEY_COLUMN, "doc_kind", "body")
            )
            for row_index, (group_key, *request_args) in enumerate(zip(*columns)):
                if group_key != accepted_group:
                    status, _ = responses[row_index] = get_response(
                        Request(*request_args), batch, row_index
                    )
                    accepted_group = group_key if status in range(200, 300) else None
            yield _to_entry_batch(batch, responses)

    return due.mapInArrow(send_partition, _ENTRY_SCHEMA)


def _to_entry_batch(
    due: pa.RecordBatch, responses: dict[int, tuple[int | None, str]]
) -> pa.RecordBatch:
    """Return the rows indexed by ``responses``, with their HTTP status and response body."""
    statuses, response_bodies = zip(*responses.values()) if responses else ((), ())
    return (
        due.drop_columns(["body", "rivals"])
        .take(pa.array(list(responses), pa.int32()))
        .append_column("http_status", pa.array(statuses, pa.int32()))
        .append_column("response_body", pa.array(response_bodies, pa.string()))
    )


def record_amendments(edited: DataFrame, path: str) -> None:
    """Record each edit to a posted document once, with the original and edited content.

    ``edited`` has the columns of ``IDENTITY_SCHEMA`` and of ``select_created_versions``.
    """
    created_columns = "created_file", "created_pos", difference(), "created_content"
    content = F.col("content").alias("edited_content")
    amendments = edited.select(
        *DOCUMENT_KEYS, *VOUCHER_KEYS, "digest", "total", *created_columns, content
    )
    append_new(amendments, path, [*DOCUMENT_KEYS, "digest"])
