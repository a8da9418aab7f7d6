"""Backfill a new live table by replaying historical data through its streaming input folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook import storage
from tillbook.operators.relational import batch_number
from tillbook.sources.tables import stream_table
from tillbook.streaming.live import LiveTable


class Replay:
    """Replays historical data as ``deliveries`` out-of-order batches under ``folder``.

    Each batch is delivered once. If the folder is reused, only the pending batches and any new
    files in ``<folder>/inbox/<table>`` are processed.
    """

    def __init__(self, spark: SparkSession, folder: str, deliveries: int) -> None:
        self.spark = spark
        self.folder = folder
        self.deliveries = deliveries
        self._tables: list[str] = []

    def stream(self, table: str, history_df: DataFrame, together: str) -> DataFrame:
        """Stage ``history_df`` if not already staged and return a stream of the table's inbox.

        Rows with the same value in the ``together`` column are assigned to the same batch.
        """
        marker_path = f"{self.folder}/waiting/_{table}_dealt"
        if not storage.exists(self.spark, marker_path):
            batched_df = history_df.withColumn(
                "delivery", batch_number(together, self.deliveries)
            )
            batched_df.write.parquet(
                f"{self.folder}/waiting/{table}", "overwrite", "delivery"
            )
            storage.make_folder(self.spark, f"{self.folder}/inbox/{table}")
            storage.touch(self.spark, marker_path)
        self._tables.append(table)
        return stream_table(self.spark, f"{self.folder}/inbox/{table}", table)

    def play(self, live_table: LiveTable) -> DataFrame:
        """Restart the live table from its checkpoint for each batch, then return its contents."""
        pending_batches = {
            table: storage.list_matching_names(
                self.spark, f"{self.folder}/waiting/{table}/delivery=*"
            )
            for table in self._tables
        }
        for batch_index in range(max([1, *map(len, pending_batches.values())])):
            for table, batches in pending_batches.items():
                if batch_index < len(batches):
                    self._deliver(f"{table}/{batches[batch_index]}")
            live_table.catch_up()
        return live_table.read()

    def _deliver(self, batch_path: str) -> None:
        inbox_path = (
            f"{self.folder}/inbox/{batch_path.replace('delivery=', 'history-')}"
        )
        storage.move(self.spark, f"{self.folder}/waiting/{batch_path}", inbox_path)
