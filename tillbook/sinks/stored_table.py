"""Partitioned Parquet tables with exactly-once batch updates. Each allows one writer at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook import storage
from tillbook.functions.text import matches
from tillbook.operators.relational import lookup
from tillbook.sinks.versions import Draft, Versions

Transform = Callable[[DataFrame], DataFrame]
Partitions = Iterable[str | date] | None

PARTITION_COL = "part"
MOST_DELTAS = 16


def _filter_partitions(rows: DataFrame, parts: Partitions) -> DataFrame:
    return (
        rows
        if parts is None
        else rows.filter(F.col(PARTITION_COL).isin(*map(str, parts)))
    )


@dataclass(frozen=True)
class StoredTable:
    """A table at ``<path>/rows``, partitioned by ``part``, a non-null function of the row key.

    Each partition alternates between two slots. Readers use one while the other is written, so
    overwrites are atomic and the table never needs more than twice its size in storage.
    """

    spark: SparkSession
    path: str
    schema: StructType
    part: Column

    @classmethod
    def like(cls, rows: DataFrame, path: str, partition_expr: Column) -> StoredTable:
        """Open or create a table with the schema of ``rows``, a batch or streaming DataFrame."""
        name = partition_expr.cast("string")
        partition_expr = F.when(matches(name, "[0-9A-Za-z_-]+"), name).otherwise(
            F.sha2(name, 256)
        )
        return cls(
            rows.sparkSession,
            path,
            rows.withColumn(PARTITION_COL, partition_expr).schema,
            partition_expr,
        )

    def parts_of(self, rows: DataFrame) -> list[str]:
        return [
            partition for (partition,) in rows.select(self.part).distinct().collect()
        ]

    def read(self, parts: Partitions = None, without: Iterable[str] = ()) -> DataFrame:
        """Read the given partitions (all by default), excluding those in ``without``."""
        versions = Versions.current(self.spark, self.path).numbers
        selected = versions.keys() & (versions if parts is None else map(str, parts))
        paths = (
            f"{self.path}/rows/{PARTITION_COL}={partition}/slot={versions[partition] % 2}"
            for partition in sorted(selected.difference(without))
        )
        return self.spark.read.schema(self.schema).parquet(*paths).drop(PARTITION_COL)

    def draft_parts(self, rows: DataFrame, parts: Iterable[str]) -> Draft:
        """Stage ``rows`` as the next versions of ``parts``, which must match their partitions."""
        draft = Versions.current(self.spark, self.path).draft(parts)
        slot = F.col(PARTITION_COL).isin(
            *(partition for partition, version in draft.numbers.items() if version % 2)
        )
        staged = rows.withColumn(PARTITION_COL, self.part).withColumn(
            "slot", slot.cast("int")
        )
        writer = staged.hint("rebalance", PARTITION_COL).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            f"{self.path}/rows", mode="overwrite", partitionBy=[PARTITION_COL, "slot"]
        )
        return draft

    def replace_parts(
        self, rows: DataFrame, parts: Iterable[str] | None = None
    ) -> None:
        """Overwrite the partitions present in ``rows``, leaving the others unchanged."""
        self.draft_parts(rows, self.parts_of(rows) if parts is None else parts).switch()


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table where the cost of an upsert is proportional to the batch size.

    ``combine`` reduces rows with the same key to one, regardless of batch or order. Each batch is
    appended as a delta, and reads combine the deltas with the affected partitions. After
    ``MOST_DELTAS`` batches, those partitions are compacted and the delta directories are reused.

    Each completed step is recorded in a journal, so retrying a batch after a failure at any point
    neither loses nor duplicates data.
    """

    base: StoredTable
    combine: Transform

    @classmethod
    def like(
        cls, rows: DataFrame, path: str, partition_expr: Column, combine: Transform
    ) -> MergedTable:
        return cls(StoredTable.like(rows, path, partition_expr), combine)

    def read(self, parts: Partitions = None) -> DataFrame:
        """Read the given partitions (all by default)."""
        parts = None if parts is None else list(parts)
        self._finish_compaction()
        merged, affected_partitions = self._merged_parts(parts)
        return self.base.read(parts, without=affected_partitions).unionByName(merged)

    def merge(self, batch_id: int, updates: DataFrame) -> None:
        """Upsert a batch. This is a no-op if ``batch_id`` has already been merged."""
        if self._is(f"merged-{batch_id}"):
            return
        self._finish_compaction()
        if self._deltas() >= MOST_DELTAS:
            self.compact()
        delta = updates.withColumn(PARTITION_COL, self.base.part).sortWithinPartitions(
            PARTITION_COL
        )
        delta.write.parquet(self._folder(f"deltas/{self._deltas()}"), mode="overwrite")
        self._mark(f"merged-{batch_id}")

    def load(self, rows: DataFrame, dedup_key: str, summarize: Transform) -> None:
        """Summarize and merge rows whose ``dedup_key`` (e.g. source file) has not been loaded yet.

        All rows for a key must be passed together. Keys are recorded before the merge but count as
        loaded only once the batch commits, so keys and data stay consistent after a failure.
        """
        batch_id = self._batches()
        new_rows = deduplicate_across_batches(
            rows, dedup_key, self._folder("loaded"), batch_id
        )
        self.merge(batch_id, summarize(new_rows))

    def compact(self) -> None:
        """Compact the deltas into their partitions, staging the result first to allow resuming."""
        if not self._is(f"staged-{self._batches()}"):
            merged = self._merged_parts(None)[0].withColumn(
                PARTITION_COL, self.base.part
            )
            merged.hint("rebalance", PARTITION_COL).write.parquet(
                self._folder("staging"), mode="overwrite"
            )
            self._mark(f"staged-{self._batches()}")
        self._finish_compaction()

    def _finish_compaction(self) -> None:
        batch_count = self._batches()
        if self._is(f"staged-{batch_count}") and not self._is(
            f"compacted-{batch_count}"
        ):
            self.base.replace_parts(self._stored("staging"))
            self._mark(f"compacted-{batch_count}")

    def _merged_parts(self, parts: Partitions) -> tuple[DataFrame, list[str]]:
        """Return merged rows for partitions with deltas, and the base partitions they replace."""
        deltas = _filter_partitions(
            self._stored(*(f"deltas/{n}" for n in range(self._deltas()))), parts
        )
        affected_partitions = (
            self.base.parts_of(deltas) if self._deltas() < self._batches() else []
        )
        return (
            self.combine(
                self.base.read(affected_partitions).unionByName(
                    deltas.drop(PARTITION_COL)
                )
            ),
            affected_partitions,
        )

    def _batches(self) -> int:
        return storage.count_matches(self.base.spark, self._folder("journal/merged-*"))

    def _deltas(self) -> int:
        compaction_markers = storage.list_matching_names(
            self.base.spark, self._folder("journal/compacted-*")
        )
        return self._batches() - max(
            (int(name.partition("-")[2]) for name in compaction_markers), default=0
        )

    def _folder(self, name: str) -> str:
        return f"{self.base.path}/{name}"

    def _stored(self, *subdirs: str) -> DataFrame:
        return self.base.spark.read.schema(self.base.schema).parquet(
            *map(self._folder, subdirs)
        )

    def _is(self, step: str) -> bool:
        return storage.exists(self.base.spark, self._folder(f"journal/{step}"))

    def _mark(self, step: str) -> None:
        storage.touch(self.base.spark, self._folder(f"journal/{step}"))


def deduplicate_across_batches(
    rows: DataFrame, dedup_key: str, state_dir: str, batch_id: int
) -> DataFrame:
    """Return rows whose ``dedup_key`` is in no earlier batch, recording the keys in ``state_dir``.

    Only lower batch IDs count as earlier, so replaying a batch returns the same rows.
    """
    spark = rows.sparkSession
    batch_keys = rows.select(dedup_key).distinct()
    storage.make_folder(spark, state_dir)
    seen_keys = spark.read.schema(
        batch_keys.withColumn("batch", F.lit(0)).schema
    ).parquet(state_dir)
    new_keys = batch_keys.join(
        seen_keys.filter(F.col("batch") < batch_id), dedup_key, "left_anti"
    )
    batch_dir = f"{state_dir}/batch={batch_id}"
    new_keys.write.parquet(batch_dir, mode="overwrite")
    return lookup(
        rows,
        spark.read.schema(batch_keys.schema).parquet(batch_dir),
        [dedup_key],
        "left_semi",
    )


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the rows :func:`append_new` wrote to ``path``. A missing path gives an empty result."""
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.parquet(path)
        if storage.exists(spark, path)
        else reader.parquet().limit(0)
    )


def append_new(rows: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append rows whose non-null keys are not yet in ``path``. Idempotent, even after a failure."""
    existing_keys = read_appended(rows.sparkSession, path, rows.select(*keys).schema)
    rows.join(existing_keys, list(keys), "left_anti").select(
        rows.columns
    ).write.parquet(path, "append")
