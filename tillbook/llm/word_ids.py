"""Encode a corpus as blocks of word ids, which are much smaller to shuffle than words or hashes.

Each block is first dictionary-encoded with local *codes*. It then looks up the global ids in the
vocabulary shards, once per distinct word, so even the most frequent word is not a hot key. Words
contain no whitespace, so a list of words is serialized as one space-delimited string.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm import varints
from tillbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    one_list,
    concat_ranges,
)
from tillbook.llm.frames import LARGE_CELL_PARQUET_OPTIONS, cogroup
from tillbook.llm.routing import FAN_OUT, MESSAGE_SCHEMA, MergedRows, Route
from tillbook.llm.texts import (
    WHITE_SPACE,
    corpus_bytes,
    hash_words,
    numbered_chunks,
    split_words,
)
from tillbook.operators.running import add_running_aggs_by_order, running_sum
from tillbook.workspace import materialize, working_space

# Ids reserved for special tokens.
UNKNOWN, NO_WORD, START, END = range(4)

BLOCK_BYTES = 6 << 20

_BLOCKS_SCHEMA = "block long, doc_ids array<long>, training array<boolean>, lengths array<long>, ids binary"
_RANKED_SCHEMA = "shard long, words binary, counts array<long>, sizes array<long>"


class Frequencies(NamedTuple):
    """Run-length encoded word counts: ``sizes[i]`` consecutive ids have the count ``counts[i]``.

    Ids are assigned by descending frequency, so an id determines its count. The distinct counts sum
    to at most the N training tokens, so there are fewer than sqrt(2N) runs.
    """

    counts: np.ndarray
    sizes: np.ndarray

    def of(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.cumsum(self.sizes).searchsorted(ids, "right")]

    def first_ids(self, counts: np.ndarray) -> np.ndarray:
        """Return the lowest word id for each of the given counts."""
        return lengths_to_offsets(self.sizes)[
            END + 1 + (-self.counts[END + 1 :]).searchsorted(-counts)
        ]


@dataclass(frozen=True)
class Vocabulary:
    """A sharded vocabulary. ``table`` lists each ``shard``'s ``words`` by descending frequency.

    Its ``stretches`` column holds runs of equally frequent words. Each run has a ``count``, a
    ``size``, and ``before``, the number of words with that count in preceding shards.
    """

    table: DataFrame
    shards: int
    documents: int
    frequencies: Broadcast[Frequencies]

    @classmethod
    def of(cls, table: DataFrame, num_shards: int, num_documents: int) -> Vocabulary:
        runs = table.select(F.inline("stretches")).groupBy("count").agg(F.sum("size"))
        counts, sizes = runs.toArrow().sort_by([("count", "descending")]).columns
        counts = np.append([0] * END + [num_documents], counts.to_numpy())
        frequencies = Frequencies(counts, np.append([1] * (END + 1), sizes.to_numpy()))
        return cls(
            table,
            num_shards,
            num_documents,
            table.sparkSession.sparkContext.broadcast(frequencies),
        )


@dataclass(frozen=True)
class EncodedCorpus:
    """A corpus encoded as word ids. Each row of ``blocks`` holds a batch of complete documents."""

    vocabulary: Vocabulary
    blocks: DataFrame
    made_vocabulary: bool


def encode(
    docs: DataFrame,
    training: Column | bool = True,
    vocabulary: Vocabulary | None = None,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> EncodedCorpus:
    """Encode each row as word ids and record its ``training`` flag.

    Text is ASCII-lowercased and split on ASCII whitespace; null text has no words. If no
    ``vocabulary`` is given, one is built from all words in the training rows. Out-of-vocabulary
    words map to ``UNKNOWN``. Extra columns are used only by ``training``, where null means false.
    """
    corpus_df = corpus_bytes(
        docs, F.coalesce(F.lit(training), F.lit(False)).alias("training")
    )

    def map_codes_to_ids(block: pa.Table, responses: pa.Table) -> pa.Table:
        (ids,) = route.read(responses, _word_counts_batch(block), 1)
        packed_ids = varints.pack(ids[varints.unpack(block["ids"])[0]])
        return block.drop_columns(["ids", "words", "counts"]).append_column(
            "ids", packed_ids
        )

    with working_space(docs.sparkSession, "word-ids") as save_result:
        blocks = materialize(
            _split_into_blocks(corpus_df, block_bytes),
            "blocks",
            options=LARGE_CELL_PARQUET_OPTIONS,
        )
        training_doc_count = F.sum(F.size(F.array_remove("training", False)))
        num_blocks, num_documents = (
            value or 0 for value in blocks.agg(F.count("*"), training_doc_count).first()
        )
        route = Route(
            _WordCountCodec(),
            vocabulary.shards if vocabulary else max(num_blocks, 1),
            fan_out,
        )
        messages, route_responses = route.send(
            blocks.select("block", "words", "counts"), _word_counts_batch
        )
        if is_new_vocabulary := vocabulary is None:
            ranked_df = messages.groupBy("shard").applyInArrow(
                _rank_words, _RANKED_SCHEMA
            )
            table = _with_frequency_runs(
                materialize(ranked_df, "words", options=LARGE_CELL_PARQUET_OPTIONS)
            )
            vocabulary = Vocabulary.of(
                save_result(table, LARGE_CELL_PARQUET_OPTIONS),
                route.shards,
                num_documents,
            )
        cogrouped = cogroup(
            blocks, route_responses(_lookup_word_ids(messages, vocabulary)), "block"
        )
        encoded_df = save_result(
            cogrouped.applyInArrow(map_codes_to_ids, _BLOCKS_SCHEMA),
            LARGE_CELL_PARQUET_OPTIONS,
        )
        return EncodedCorpus(vocabulary, encoded_df, is_new_vocabulary)


class _WordCountCodec:
    """Routing codec for record batches with ``word`` and ``count`` columns."""

    def hashes(self, rows: pa.RecordBatch) -> np.ndarray:
        return hash_words(rows["word"])

    def pack(
        self, rows: pa.RecordBatch, order: np.ndarray, lengths: np.ndarray
    ) -> pa.ListArray:
        words, counts = rows.take(order).columns
        counts = varints.pack(counts.to_numpy(), lengths)
        return varints.zip_columns([_join_words(words, lengths), counts])

    def merge(self, packed: pa.ChunkedArray) -> MergedRows:
        words = _split_joined_words(pc.list_element(packed, 0)).dictionary_encode()
        counts, lengths = varints.unpack(pc.list_element(packed, 1))
        indices = words.indices.to_numpy()
        word_counts = {
            "word": words.dictionary,
            "count": np.bincount(indices, counts).astype(np.int64),
        }
        return MergedRows(pa.record_batch(word_counts), indices, lengths)


def _word_counts_batch(block: pa.Table) -> pa.RecordBatch:
    counts = varints.unpack(block["counts"])[0]
    return pa.record_batch(
        {"word": _split_joined_words(block["words"]), "count": counts}
    )


def _join_words(words: pa.Array, lengths: np.ndarray | None = None) -> pa.Array:
    return pc.binary_join(
        one_list(words) if lengths is None else to_list_array(words, lengths), b" "
    )


def _split_joined_words(joined: pa.ChunkedArray) -> pa.Array:
    words = pc.split_pattern(joined.combine_chunks(), b" ").flatten()
    return words.filter(pc.not_equal(words, b"")).cast(pa.binary())


def _split_into_blocks(corpus_df: DataFrame, block_bytes: int) -> DataFrame:
    """Split the corpus into blocks with ``words``, ``counts`` and block-local codes in ``ids``."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, chunk in numbered_chunks(batches, block_bytes):
            words, codes, lengths = split_words(chunk["text"], WHITE_SPACE)
            training_mask = np.repeat(
                chunk["training"].to_numpy(zero_copy_only=False), lengths
            )
            yield pa.record_batch(
                {
                    "block": [block],
                    "doc_ids": one_list(chunk["doc_id"]),
                    "training": one_list(chunk["training"]),
                    "lengths": one_list(lengths),
                    "ids": varints.pack(codes),
                    "words": _join_words(words),
                    "counts": varints.pack(
                        np.bincount(codes[training_mask], minlength=len(words))
                    ),
                }
            )

    return corpus_df.mapInArrow(
        build_blocks, f"{_BLOCKS_SCHEMA}, words binary, counts binary"
    )


def _rank_words(messages: pa.Table) -> pa.Table:
    word_counts = _WordCountCodec().merge(messages["packed"]).rows
    word_counts = word_counts.filter(pc.greater(word_counts["count"], 0))
    words, counts = word_counts.sort_by(
        [("count", "descending"), ("word", "ascending")]
    ).columns
    counts, sizes = map(one_list, np.unique(counts.to_numpy(), return_counts=True))
    shard = messages["shard"][:1]
    return pa.table(
        {"shard": shard, "words": _join_words(words), "counts": counts, "sizes": sizes}
    )


def _with_frequency_runs(ranked_df: DataFrame) -> DataFrame:
    shard_runs = ranked_df.select(
        "shard", F.inline(F.arrays_zip("counts", "sizes")).alias("count", "size")
    )
    cumulative_df = add_running_aggs_by_order(
        shard_runs, ["count"], ["shard"], {"so_far": running_sum(F.col("size"))}
    )
    run = F.struct("count", "size", (F.col("so_far") - F.col("size")).alias("before"))
    runs = F.sort_array(F.collect_list(run), asc=False).alias("stretches")
    return ranked_df.select("shard", "words").join(
        cumulative_df.groupBy("shard").agg(runs), "shard"
    )


def _lookup_word_ids(messages: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    frequencies = vocabulary.frequencies

    def lookup_in_shard(requests: pa.Table, vocab_shard: pa.Table) -> pa.Table:
        if not len(requests):
            return requests
        runs = pc.list_flatten(vocab_shard["stretches"]).flatten()
        counts, sizes, run_offsets = (column.to_numpy() for column in runs)
        ids = np.append(
            concat_ranges(frequencies.value.first_ids(counts) + run_offsets, sizes),
            UNKNOWN,
        )
        merged = _WordCountCodec().merge(requests["packed"])
        ranks = pc.index_in(
            merged.rows["word"], _split_joined_words(vocab_shard["words"])
        ).fill_null(-1)
        return merged.reply(requests, ids[None, ranks.to_numpy()])

    return cogroup(messages, vocabulary.table, "shard").applyInArrow(
        lookup_in_shard, MESSAGE_SCHEMA
    )
