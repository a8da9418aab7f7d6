"""Document sharding with a Maglev consistent hashing lookup table.

Each shard derives a permutation of the slots of a prime-sized table from its name alone. Shards
claim their next preferred free slot in round-robin order, so their shares are balanced to within
one round, and adding or removing a shard reassigns few other slots. See Eisenbud et al., "Maglev:
A Fast and Reliable Software Network Load Balancer" (2016).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import cycle
from math import isqrt

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SLOTS = 65_537
# The lookup table is broadcast, so its size is capped.
MAX_SLOTS = 1 << 22


def equal_shards(num_shards: int) -> dict[str, int]:
    return {f"shard-{index:05d}": 1 for index in range(num_shards)}


def lookup_table(
    shard_weights: Mapping[str, int], slots: int = TABLE_SLOTS
) -> list[str]:
    """Return the shard for each slot. ``shard_weights`` maps names to slots claimed per round.

    Using 100 slots per unit of weight keeps each shard's share within 1% of its target.
    """
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % n == 0 for n in range(2, isqrt(slots) + 1)
    ):
        raise ValueError(f"the number of slots must be a prime up to {MAX_SLOTS}")
    if (
        not shard_weights
        or min(shard_weights.values()) < 1
        or sum(shard_weights.values()) > slots
    ):
        raise ValueError(
            "shards need positive weights that add up to at most the number of slots"
        )
    preferences = {name: _slot_permutation(name, slots) for name in shard_weights}
    round_robin = cycle(
        [name for name in sorted(shard_weights) for _ in range(shard_weights[name])]
    )
    slot_to_shard: dict[int, str] = {}
    while len(slot_to_shard) < slots:
        name = next(round_robin)
        slot_to_shard[
            next(slot for slot in preferences[name] if slot not in slot_to_shard)
        ] = name
    return [slot_to_shard[slot] for slot in range(slots)]


def _slot_permutation(name: str, slots: int) -> Iterator[int]:
    """Return a shard's slot preferences. ``slots`` is prime, so any step visits each slot once."""
    quotient, offset = divmod(xxhash.xxh3_128_intdigest(name.encode()), slots)
    step = quotient % (slots - 1) + 1
    return ((offset + i * step) % slots for i in range(slots))


def assign_shards(
    docs: DataFrame,
    shard_weights: Mapping[str, int],
    key: str = "doc_id",
    slots: int = TABLE_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, replacing any existing columns with those names.

    Costs one hash and one lookup per row, with no shuffle. The key is cast to string before
    hashing. Rows with equal keys share a shard, as do all rows with a null key. Other columns do
    not affect the assignment, and empty input returns no rows.
    """
    slot_table = pa.table(
        {"slot": range(slots), "shard": lookup_table(shard_weights, slots)}
    )
    lookup_df = docs.sparkSession.createDataFrame(slot_table)
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(slots))
    with_slot = docs.withColumn("slot", slot).drop("shard")
    return with_slot.join(
        F.broadcast(lookup_df), with_slot["slot"] == lookup_df["slot"]
    ).drop(lookup_df["slot"])


def write_shards(sharded_docs: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by shard to a new ``path``, and return the rows read back from it.

    Large shards are written by multiple tasks.
    """
    sharded_docs.hint("rebalance", "shard").write.parquet(path, partitionBy="shard")
    return sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)
