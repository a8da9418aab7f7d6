"""Tables that are incrementally updated by a streaming query."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.sinks.stored_table import MergedTable, Transform
from tillbook.workspace import short_lived_scratch


@dataclass(frozen=True)
class LiveTable:
    """A streaming DataFrame and the persisted table it updates.

    ``apply`` receives a micro-batch and its batch ID, and must be idempotent. Checkpoints are
    stored under ``folder``, so a new ``LiveTable`` on the same folder resumes from the last one.
    """

    stream: DataFrame
    folder: str
    apply: Callable[[DataFrame, int], object]
    read: Callable[..., DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with an optional trigger, such as ``processingTime="5 minutes"``."""
        writer = self.stream.writeStream.foreachBatch(self._take_in)
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available data, blocking until the query stops."""
        self.start(availableNow=True).awaitTermination()

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(batch_df.sparkSession):
            self.apply(batch_df, batch_id)


def build_merged_live_table(
    stream_df: DataFrame,
    folder: str,
    partition_col: Column,
    combine: Transform,
    finalize: Transform,
) -> LiveTable:
    """Build a live table that aggregates with ``combine`` and applies ``finalize`` on read.

    ``read`` accepts optional partition values, such as dates, and scans only those partitions.
    """
    table = MergedTable.like(
        combine(stream_df), f"{folder}/table", partition_col, combine
    )
    return LiveTable(
        stream_df,
        folder,
        apply=lambda batch_df, batch_id: table.merge(batch_id, combine(batch_df)),
        read=lambda partitions=None: finalize(table.read(partitions)),
    )
