from __future__ import annotations

from collections import Counter

import pytest
import xxhash

from tests.helpers import values
from tests.llm.corpus import documents, make_edge_case_rows
from tillbook.llm.sharding import (
    assign_shards,
    equal_shards,
    lookup_table,
    write_shards,
)


def test_slot_counts_match_weights_within_one_round():
    assert set(Counter(lookup_table(equal_shards(10), 1009)).values()) == {100, 101}
    assert Counter(lookup_table({"small": 1, "large": 3}, 401)) == {
        "large": 301,
        "small": 100,
    }


def test_adding_shard_reassigns_few_slots_between_existing_shards():
    before = lookup_table(equal_shards(20))
    after = lookup_table(equal_shards(21))
    reassigned = [new for old, new in zip(before, after) if old != new]
    assert sum(new != "shard-00020" for new in reassigned) < 0.01 * len(before)


def test_lookup_table_is_independent_of_shard_order():
    assert lookup_table({"a": 1, "b": 2}, 101) == lookup_table({"b": 2, "a": 1}, 101)


@pytest.mark.parametrize(
    "shards, slots", [({"a": 1}, 100), ({}, 7), ({"a": 0}, 7), ({"a": 8}, 7)]
)
def test_lookup_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        lookup_table(shards, slots)


def test_rows_are_written_to_the_shard_assigned_to_their_slot(spark, tmp_path):
    docs_df = documents(spark, make_edge_case_rows(["a" * 2_000_000, *"bcdefgh"]))
    shards = equal_shards(3)
    assigned_df = assign_shards(docs_df, shards, slots=101)
    assert (
        "Exchange hash"
        not in assigned_df._jdf.queryExecution().executedPlan().toString()
    )
    written_df = write_shards(assigned_df, f"{tmp_path}/shards")
    table = lookup_table(shards, 101)
    assert values(written_df, "doc_id", "text") == values(docs_df, "doc_id", "text")
    assert all(
        table[slot] == shard for slot, shard in values(written_df, "slot", "shard")
    )
    assert len(set(values(written_df.filter("doc_id = 0"), "shard"))) == 1


def test_empty_input_produces_no_shards(spark, tmp_path):
    assigned_df = assign_shards(documents(spark, []), equal_shards(3))
    assert write_shards(assigned_df, f"{tmp_path}/shards").count() == 0


def reference_shard_assignments(
    keys: list, shard_names: list[str], num_slots: int
) -> list[tuple[int, str]]:
    """Return each key's slot and shard, using a Maglev lookup table filled one slot at a time."""
    table = [None] * num_slots
    next_slot = {}
    skip = {}
    for name in shard_names:
        name_hash = xxhash.xxh3_128_intdigest(name.encode())
        next_slot[name], skip[name] = (
            name_hash % num_slots,
            name_hash // num_slots % (num_slots - 1) + 1,
        )
    for i in range(num_slots):
        name = shard_names[i % len(shard_names)]
        while table[next_slot[name]]:
            next_slot[name] = (next_slot[name] + skip[name]) % num_slots
        table[next_slot[name]] = name
    digests = (xxhash.xxh64_digest(str(key).encode(), seed=42) for key in keys)
    key_slots = (int.from_bytes(digest, signed=True) % num_slots for digest in digests)
    return [(slot, table[slot]) for slot in key_slots]


@pytest.mark.parametrize("kind", ["int", "long", "string"])
def test_shard_assignment_matches_reference_for_each_key_type(spark, kind):
    docs_df = spark.range(-50, 50).selectExpr(f"cast(id AS {kind}) AS doc_id", "id")
    actual = values(
        assign_shards(docs_df, equal_shards(5), slots=101), "id", "slot", "shard"
    )
    assert [row[1:] for row in actual] == reference_shard_assignments(
        range(-50, 50), [*equal_shards(5)], 101
    )
