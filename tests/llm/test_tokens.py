"""Test byte-pair encoding and token files, using the tokenizers library as the reference."""

from __future__ import annotations

import io
import json
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tillbook.llm import bpe
from tillbook.llm.bitpacking import (
    TokenReader,
    TokenWriter,
    required_bit_width,
    pack,
    unpack,
)
from tillbook.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from tillbook.llm.pieces import load_tokenizer, read_tokenizer, splits_into_words
from tillbook.llm.token_files import read_manifest, read_token_files, write_token_files

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [BYTE_TOKENIZER, WORD_TOKENIZER]
)
FRAGMENTS = [
    *" \n\t.,'aAsé1\u00a0\u2003\u0085\u0301\x1cΣ",
    "ll",
    "the",
    "<|endoftext|>",
]


@cache
def coders(name: str):
    spec = read_tokenizer(name)
    return load_tokenizer(spec), bpe.text_encoder(spec), bpe.Decoder(spec)


def reference_encode(name: str, text: str | None) -> list[int]:
    return coders(name)[0].encode(text or "", add_special_tokens=False).ids


def reference_decode(name: str, ids: list[int]) -> str:
    return coders(name)[0].decode(ids, skip_special_tokens=False)


@parametrize_tokenizers
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encoding_and_decoding_match_reference(name, texts):
    _, encoder, decoder = coders(name)
    ids = encoder(pa.array([text.encode() for text in texts]))
    assert ids.to_pylist() == [reference_encode(name, text) for text in texts]
    assert decoder(ids).to_pylist() == [
        reference_decode(name, row) for row in ids.to_pylist()
    ]


def test_rank_tree_returns_leftmost_pair_with_lowest_rank():
    trees = bpe.BatchedRankTree(np.array([7, 3, 3, 9, 5, 6, 5, 4]), width=4)
    assert np.stack(trees.lowest(np.arange(2))).T.tolist() == [[0, 3, 1], [1, 4, 7]]
    trees.update(np.array([1, 7]), np.array([8, 5]))
    assert np.stack(trees.lowest(np.arange(2))).T.tolist() == [[0, 3, 2], [1, 5, 4]]


@parametrize_tokenizers
def test_round_trip_matches_reference_for_every_row(spark, name):
    rows = make_edge_case_rows([prose(1, 20_000), "ab" * 40_000, "=" * 50_001])
    spec = read_tokenizer(name)
    expected = [
        (doc_id, ids := reference_encode(name, text), reference_decode(name, ids))
        for doc_id, text in rows
    ]
    docs_df = documents(spark, rows)
    assert_same_rows(bpe.round_trip(docs_df, spec), expected)
    encoded_df = docs_df.select("doc_id", bpe.encode("text", spec).alias("ids"))
    assert_same_rows(
        encoded_df.withColumn("decoded", bpe.decode("ids", spec)), expected
    )
    assert bpe.round_trip(documents(spark, []), spec).count() == 0


def test_decoder_skips_null_and_unknown_ids():
    rows = pa.array([None, [], [64, None, 999_999, 65], [127]], pa.list_(pa.int32()))
    assert coders(BYTE_TOKENIZER)[2](rows).to_pylist() == ["", "", "ab", "\ufffd"]


def test_unrecognized_tokenizers_disable_splitting_and_unsupported_ones_raise():
    spec = json.loads(read_tokenizer(BYTE_TOKENIZER))
    assert splits_into_words(json.dumps(spec)) and splits_into_words(
        read_tokenizer(WORD_TOKENIZER)
    )
    spec["pre_tokenizer"]["add_prefix_space"] = spec["model"]["byte_fallback"] = True
    assert not splits_into_words(json.dumps(spec))
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.encode("text", json.dumps(spec))


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 31, 32])
def test_ids_are_packed_least_significant_bit_first(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 128)
    packed_int = sum(token_id << bits * i for i, token_id in enumerate(ids.tolist()))
    assert pack(ids, bits) == packed_int.to_bytes(16 * bits, "little")
    assert unpack(pack(ids[:70], bits), bits)[:70].tolist() == ids[:70].tolist()
    assert (required_bit_width(1 << bits), required_bit_width((1 << bits) + 1)) == (
        bits,
        bits + 1,
    )
    with pytest.raises(ValueError):
        pack(np.array([1 << bits]), bits)


def test_token_reader_supports_random_access():
    ids = np.random.default_rng(0).integers(0, 1 << 11, 15_000)
    file = io.BytesIO()
    writer = TokenWriter(file, 11)
    writer.add(pa.array([None, 4]), ids[:4101], np.array([1, 4100]))
    writer.add(pa.array([9]), ids[4101:], np.array([10_899]))
    writer.finish()
    reader = TokenReader(file)
    for start, stop in [
        (0, 15_000),
        (4095, 4103),
        (4096, 4096),
        (9000, 9001),
        (15_000, 15_000),
    ]:
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()
    assert reader.doc_ids.to_pylist() == [None, 4, 9]
    assert reader.documents(1, 2).to_pylist() == [ids[1:4101].tolist()]
    with pytest.raises(ValueError, match="complete"):
        TokenReader(io.BytesIO(file.getvalue()[:-1]))


def test_token_files_contain_all_rows_sorted_by_doc_id(spark, tmp_path):
    texts = [prose(n, 50 * n) for n in range(20)] + [f"{prose(1, 9)} " * 70_000, "last"]
    rows = make_edge_case_rows(texts)[::-1]
    spec = read_tokenizer(BYTE_TOKENIZER)
    write_token_files(
        documents(spark, rows), str(tmp_path), spec, end_id=2, file_ids=1000
    )
    # Simulate an orphaned file from a failed task, using dummy content.
    (tmp_path / "tokens/00000000-000000-lost.bin").write_bytes(b"half a file")

    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    offset = 0
    sorted_rows = sorted(rows, key=lambda row: -1 if row[0] is None else row[0])
    for row, (doc_id, text) in zip(actual, sorted_rows, strict=True):
        ids = [*reference_encode(BYTE_TOKENIZER, text), 2]
        assert row == (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        offset += len(ids)
    assert read_manifest(spark, str(tmp_path)).count() > 1
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(documents(spark, []), str(tmp_path), spec, end_id=2)


def test_empty_input_produces_no_token_files(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), read_tokenizer(BYTE_TOKENIZER), 2
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
