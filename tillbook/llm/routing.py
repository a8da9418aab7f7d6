"""Routing of packed rows from blocks to the shards of a table, and of replies back to the blocks.

If every block wrote to every shard, the message count would grow quadratically with the corpus.
Instead, each sender writes to at most ``fan_out`` receivers. If there are more shards than that,
rows pass through *relays*, each serving a narrower shard range than its senders. Relays merge
duplicate keys, so even a key sent by every block reaches its shard only about ``fan_out`` times.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm import varints
from tillbook.llm.arrays import (
    mix64,
    run_start_mask,
    iter_single_row_tables,
    stable_argsort,
)
from tillbook.llm.frames import LARGE_CELL_PARQUET_OPTIONS, cogroup
from tillbook.workspace import materialize

FAN_OUT = 1024

# Requests and replies share this schema: ``block`` always identifies the requester.
MESSAGE_SCHEMA = "block long, shard long, packed array<binary>"


class MergedRows(NamedTuple):
    """Deduplicated message ``rows``, each input row's index into them, and the message lengths."""

    rows: Any
    places: np.ndarray
    lengths: np.ndarray

    def reply(self, messages: pa.Table, values: np.ndarray) -> pa.Table:
        """Build one reply per message, containing only the values for its rows in request order."""
        packed = varints.pack_columns(values.take(self.places, axis=1), self.lengths)
        return messages.select(["block", "shard"]).append_column("packed", packed)


class PayloadCodec(Protocol):
    """Defines how a row type is sharded, packed into messages in a given order, and merged."""

    def hashes(self, rows: Any) -> np.ndarray: ...

    def pack(
        self, rows: Any, order: np.ndarray, lengths: np.ndarray
    ) -> pa.ListArray: ...

    def merge(self, packed: pa.ChunkedArray) -> MergedRows: ...


class RoutedMessages(NamedTuple):
    """The ``messages`` delivered to the shards, and ``back``, which routes replies to the blocks."""

    messages: DataFrame
    back: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Route:
    """Routes rows to ``shards`` using the ``cargo`` codec. ``hops_done`` counts completed hops."""

    cargo: PayloadCodec
    shards: int
    fan_out: int = FAN_OUT
    hops_done: int = 0

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("a sender needs at least two receivers")

    def send(
        self, blocks: DataFrame, get_rows: Callable[[pa.Table], Any]
    ) -> RoutedMessages:
        """Send the distinct rows of each materialized block. Relays are stored in scratch space."""

        def build_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_single_row_tables(batches):
                rows = get_rows(block)
                sender_id = block["block"].to_numpy()
                order, range_ids, lengths = self._deal(rows)
                salt = int(mix64(sender_id.astype(np.uint64))[0]) % self._span
                yield pa.record_batch(
                    {
                        "block": sender_id.repeat(len(range_ids)),
                        "shard": range_ids * self._span + salt,
                        "packed": self.cargo.pack(rows, order, lengths),
                    }
                )

        messages = blocks.mapInArrow(build_messages, MESSAGE_SCHEMA)
        return (
            self._relay(messages)
            if self._span > 1
            else RoutedMessages(messages, lambda replies: replies)
        )

    def read(self, replies: pa.Table, rows: Any, num_columns: int) -> np.ndarray:
        """Decode a block's replies into ``num_columns`` values per sent row. Runs inside a task."""
        order = self._deal(rows)[0]
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        values = varints.unpack_columns(
            replies.sort_by("shard")["packed"], num_columns
        )[0]
        return values.take(inverse_order, axis=1)

    @property
    def _span(self) -> int:
        """Number of shards served by each next-hop receiver. All hops use the same fan-out."""
        num_hops = 1
        while self.fan_out**num_hops < self.shards:
            num_hops += 1
        fan_out = min(math.floor(self.shards ** (1 / num_hops)) + 1, self.fan_out)
        return fan_out ** (num_hops - 1 - self.hops_done)

    def _deal(self, rows: Any) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Partition rows by shard range. Return the sort order, non-empty ranges and row counts."""
        range_ids = ((self.cargo.hashes(rows) >> 32) * self.shards >> 32).view(
            np.int64
        ) // self._span
        order = stable_argsort(range_ids)
        range_ids = range_ids[order]
        starts = np.flatnonzero(run_start_mask(range_ids))
        return order, range_ids[starts], np.diff(starts, append=len(range_ids))

    def _relay(self, messages: DataFrame) -> RoutedMessages:
        next_hop = replace(self, hops_done=self.hops_done + 1)
        inboxes = messages.groupBy("shard").agg(
            F.collect_list(F.struct(*messages.columns))
        )
        relays = materialize(
            inboxes.toDF("block", "inbox"), "relays", options=LARGE_CELL_PARQUET_OPTIONS
        )

        def read_inbox(relay: pa.Table) -> pa.Table:
            return pa.Table.from_struct_array(relay["inbox"][0].values)

        def build_replies(relay: pa.Table, replies: pa.Table) -> pa.Table:
            merged = self.cargo.merge(read_inbox(relay)["packed"])
            values = next_hop.read(replies, merged.rows, len(replies["packed"][0]))
            return merged.reply(read_inbox(relay), values)

        def route_replies(replies: DataFrame) -> DataFrame:
            return cogroup(relays, downstream.back(replies), "block").applyInArrow(
                build_replies, MESSAGE_SCHEMA
            )

        downstream = next_hop.send(
            relays, lambda relay: self.cargo.merge(read_inbox(relay)["packed"]).rows
        )
        return RoutedMessages(downstream.messages, route_replies)
