"""A fixed-size bitmap filter for the frequent items of a corpus, with few false positives.

Items are hashed to slots and counted per slot. A slot's count is an upper bound on the count of
each of its items, so there are no false negatives. Slots are partitioned into shards, whose number
scales with the corpus size, and each shard sums its counts in a fixed-size array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm import varints
from tillbook.llm.texts import chunks

HashFilter = Callable[[np.ndarray], np.ndarray]

_BITS = 1 << 27
_SHARD_SLOTS = 1 << 21
_SHARD_TEXT_BYTES = 32 << 20
# Each chunk emits one row per shard, so this caps the rows per chunk.
_MAX_SHARDS = 2048
# Approximate bytes of text per item (unigram or bigram).
_BYTES_PER_ITEM = 3


def build_frequency_filter(
    texts: DataFrame,
    get_hashes: Callable[[pa.RecordBatch], np.ndarray],
    least_count: int,
) -> HashFilter:
    """Build an executor-side filter that flags hashes that may occur at least ``least_count`` times.

    If the average slot would reach that count anyway, counting is skipped and all hashes pass.
    """
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    num_slots = min(total_bytes // _SHARD_TEXT_BYTES + 1, _MAX_SHARDS) * _SHARD_SLOTS
    if least_count <= max(total_bytes / _BYTES_PER_ITEM / num_slots, 1):
        return lambda hashes: np.ones(len(hashes), bool)

    def count_per_slot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            used_slots, counts = np.unique(
                get_hashes(chunk) % num_slots, return_counts=True
            )
            shard_ids, offsets = np.divmod(used_slots.astype(np.int64), _SHARD_SLOTS)
            shards, lengths = np.unique(shard_ids, return_counts=True)
            deltas = varints.pack(varints.delta_encode(offsets, lengths), lengths)
            partial_counts = {
                "shard": shards,
                "gaps": deltas,
                "counts": varints.pack(counts, lengths),
            }
            yield pa.record_batch(partial_counts)

    def find_frequent_slots(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_SHARD_SLOTS, np.int64)
        for batch in batches:
            offsets = varints.delta_decode(*varints.unpack(batch["gaps"]))
            np.add.at(totals, offsets, varints.unpack(batch["counts"])[0])
        frequent_slots = (
            np.flatnonzero(totals >= least_count) + key[0].as_py() * _SHARD_SLOTS
        )
        yield pa.record_batch({"bit": frequent_slots % _BITS})

    nonzero_words = (
        texts.mapInArrow(count_per_slot, "shard long, gaps binary, counts binary")
        .groupBy("shard")
        .applyInArrow(find_frequent_slots, "bit long")
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(_BITS // 64, np.uint64)
    bitmap[nonzero_words["word"].to_numpy()] = (
        nonzero_words["bits"].to_numpy().view(np.uint64)
    )
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(bitmap)

    def may_be_frequent(hashes: np.ndarray) -> np.ndarray:
        bit_indices = hashes % num_slots % _BITS
        return (
            broadcast_bitmap.value[bit_indices >> 6] >> (bit_indices & 63) & 1
        ).astype(bool)

    return may_be_frequent
