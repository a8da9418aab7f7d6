from __future__ import annotations

import numpy as np
import pytest

from tillbook.llm.ngram_tables import CountTableSpec, distinct, unpack
from tillbook.llm.routing import Route


@pytest.mark.parametrize("size", [16, 64])
def test_message_count_scales_linearly_and_hot_key_is_preaggregated(spark, size):
    def make_block_rows(block):
        keys = np.append(0, 1 + 500 * block["block"][0].as_py() + np.arange(500))
        return np.stack([keys, np.ones_like(keys)])

    route = Route(CountTableSpec(keys=1, sums=1, sharded_by=1), shards=size, fan_out=4)
    messages = route.send(
        spark.range(size).toDF("block"), make_block_rows
    ).messages.toArrow()
    (keys, counts), lengths = unpack(messages["packed"], 2)
    assert len(messages) <= 4 * size
    assert np.bincount(messages["shard"]).max() <= 4
    assert np.bincount(keys, counts).tolist() == [size] + [1] * 500 * size

    shard_ids = messages["shard"].to_numpy().repeat(lengths)
    assert shard_ids.max() < size
    assert len(set(shard_ids[keys == 0])) == 1 and np.count_nonzero(keys == 0) <= 4


@pytest.mark.parametrize("step", [1, 1 << 20, 1 << 55])
def test_distinct_returns_sorted_keys_for_any_bit_width(step):
    keys = np.random.default_rng(step).integers(0, 5, (4, 2000)) * step
    unique_keys, inverse_indices = distinct(keys)
    assert (unique_keys == np.unique(keys, axis=1)).all() and (
        unique_keys[:, inverse_indices] == keys
    ).all()
