"""Exact counts of frequent phrases from a weighted de Bruijn graph.

Only maximum-length phrases are counted directly in the text. Each is an *edge* from its prefix node
to its overlapping suffix node. Shorter phrase counts are derived from the graph: a node's count is
its total outgoing edge weight plus the number of text segments ending in it. Those nodes become the
edges of the graph one word shorter, and so on down to the total word count.

A frequent phrase cannot contain a rare unigram or bigram, so segments are also split at those. This
preserves frequent phrase counts and prunes most singleton edges before the shuffle.

All sums use Spark's map-side partial aggregation, so no phrase or language becomes a hot key.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import storage
from tillbook.functions.text import as_column
from tillbook.llm.arrays import (
    flatten_binary_array,
    to_list_array,
    mix64,
    concat_ranges,
    to_binary_array,
)
from tillbook.llm.sieve import HashFilter, build_frequency_filter
from tillbook.llm.texts import Words, chunks, corpus_bytes, hash_words, split_words
from tillbook.workspace import materialize, working_space

UNKNOWN_LANGUAGE = "und"
PHRASE_KEY = ["lang", "phrase"]

# Bytes that end a text segment, and bytes that separate the words within a segment.
_SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
_WORD_DELIMITERS = b" \t"
_TABLES = ("paths", "nodes", "totals")


@dataclass(frozen=True)
class PhraseGraph:
    """The subgraph of phrases that occur at least ``least_count`` times.

    Attributes:
        paths: The ``lang``, ``words`` and ``weight`` of each unary path, a chain of edges that is
            always traversed in full. A passage shared by many documents is stored as one row.
        nodes: The ``lang``, ``size``, ``phrase`` and ``weight`` of each shorter phrase.
        totals: The total word count ``n`` per ``lang``.
    """

    edge_words: int
    paths: DataFrame
    nodes: DataFrame
    totals: DataFrame
    least_count: int = 1

    def phrases(self) -> DataFrame:
        """Return all nodes and path edges, with each edge's path length in ``path_words``."""
        last_start = F.size("words") - self.edge_words + 1
        edge_phrases = F.transform(
            F.sequence(F.lit(1), last_start),
            lambda start: F.array_join(F.slice("words", start, self.edge_words), " "),
        )
        edges = self.paths.withColumn(
            "path_words", F.size("words").cast("long")
        ).select(
            "lang",
            F.lit(self.edge_words).alias("size"),
            F.explode(edge_phrases).alias("phrase"),
            "weight",
            "path_words",
        )
        return edges.unionByName(self.nodes, allowMissingColumns=True)


def first_words(phrase: Column | str, num_words: Column | int) -> Column:
    return F.call_function(
        "substring_index", as_column(phrase), F.lit(" "), F.lit(num_words)
    )


def last_words(phrase: Column | str, num_words: Column | int) -> Column:
    return first_words(phrase, -num_words)


def build(docs: DataFrame, edge_words: int = 5, min_count: int = 100) -> PhraseGraph:
    """Build the graph of phrases up to ``edge_words`` long that occur at least ``min_count`` times.

    Texts are split into segments at ``.,;:!?`` and line breaks, then into words at spaces and tabs.
    ASCII letters are lowercased. Each ``lang`` is counted separately, with null treated as ``und``.
    """
    if edge_words < 2:
        raise ValueError("an edge needs at least two words")
    language = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = corpus_bytes(docs, language.cast("binary").alias("lang"))
    is_frequent = F.col("weight") >= min_count
    with working_space(docs.sparkSession, "phrase-graph") as persist_result:
        frequency_filter = build_frequency_filter(
            texts, _hash_unigrams_and_bigrams, min_count
        )
        counts = materialize(
            _count_edges_and_endings(texts, frequency_filter, edge_words),
            "edges",
            "size",
        )
        counts_by_size = [
            counts.filter(F.col("size") == size) for size in range(edge_words + 1)
        ]
        levels = [counts_by_size[edge_words].withColumn("ending", F.lit(0))]
        for size in reversed(range(1, edge_words)):
            levels.append(
                materialize(
                    _compute_node_flow(levels[-1], counts_by_size[size], size), "nodes"
                )
            )
        words = levels[-1].unionByName(counts_by_size[0], allowMissingColumns=True)
        edges, *nodes = (level.filter(is_frequent).drop("ending") for level in levels)
        return PhraseGraph(
            edge_words,
            paths=persist_result(_compact_unary_paths(edges, nodes[0], edge_words)),
            nodes=persist_result(reduce(DataFrame.unionByName, nodes)),
            totals=persist_result(
                words.groupBy("lang").agg(F.sum("weight").alias("n"))
            ),
            least_count=min_count,
        )


def save(graph: PhraseGraph, path: str) -> None:
    """Write a graph to a new ``path`` so it can be re-ranked without rereading the corpus.

    The settings file is written last, so a partially written graph cannot be loaded.
    """
    for name in _TABLES:
        getattr(graph, name).write.parquet(f"{path}/{name}")
    settings = {"edge_words": graph.edge_words, "least_count": graph.least_count}
    storage.write_new(
        graph.paths.sparkSession, f"{path}/settings.json", json.dumps(settings)
    )


def load(spark: SparkSession, path: str) -> PhraseGraph:
    settings = json.loads(storage.read_text(spark, f"{path}/settings.json"))
    tables = {name: spark.read.parquet(f"{path}/{name}") for name in _TABLES}
    return PhraseGraph(**settings, **tables)


class _TokenizedChunk(NamedTuple):
    """A chunk's words, each with its language, hash, and whether its segment continues after it."""

    words: Words
    languages: pa.DictionaryArray
    hashes: np.ndarray
    goes_on: np.ndarray

    @classmethod
    def of(cls, chunk: pa.RecordBatch) -> _TokenizedChunk:
        data, offsets = flatten_binary_array(chunk["text"])
        delimiter_mask = data.tobytes().translate(
            bytes(byte in _SEGMENT_DELIMITERS for byte in range(256))
        )
        boundaries = np.sort(
            np.append(offsets, np.flatnonzero(np.frombuffer(delimiter_mask, bool)))
        )
        words = split_words(
            to_binary_array(data, boundaries), _SEGMENT_DELIMITERS + _WORD_DELIMITERS
        )
        has_next = np.ones(len(words.codes), bool)
        has_next[np.cumsum(words.lengths)[words.lengths > 0] - 1] = False

        rows = (np.searchsorted(offsets, boundaries[:-1], "right") - 1).repeat(
            words.lengths
        )
        languages = chunk["lang"].dictionary_encode().take(rows)
        language_hashes = mix64(hash_words(languages.dictionary))[
            languages.indices.to_numpy()
        ]
        hashes = hash_words(words.vocabulary)[words.codes] ^ language_hashes
        return cls(words, languages, hashes, has_next)

    def pair_hashes(self) -> np.ndarray:
        return mix64(mix64(self.hashes) + np.roll(self.hashes, -1))


def _hash_unigrams_and_bigrams(chunk: pa.RecordBatch) -> np.ndarray:
    tokenized = _TokenizedChunk.of(chunk)
    return np.append(tokenized.hashes, tokenized.pair_hashes()[tokenized.goes_on])


def _count_edges_and_endings(
    texts: DataFrame, frequency_filter: HashFilter, edge_words: int
) -> DataFrame:
    """Count the occurrences of each edge and the segments ending at each node.

    A segment shorter than a node is counted whole as its own ending. A rare word is counted as the
    empty phrase, so it contributes only to the total word count.
    """

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokenized in map(_TokenizedChunk.of, chunks(batches)):
            is_frequent = frequency_filter(tokenized.hashes)
            has_next = (
                tokenized.goes_on
                & is_frequent
                & np.roll(is_frequent, -1)
                & frequency_filter(tokenized.pair_hashes())
            )
            ends = np.flatnonzero(~has_next)
            remaining = (
                ends.repeat(np.diff(ends, prepend=-1)) - np.arange(len(has_next)) + 1
            )
            starts = np.flatnonzero(
                (remaining >= edge_words - 1) | ~np.roll(has_next, 1)
            )
            sizes = np.minimum(remaining[starts], edge_words) * is_frequent[starts]
            phrase_words = tokenized.words.vocabulary.take(
                tokenized.words.codes[concat_ranges(starts, sizes)]
            )
            columns = {
                "lang": tokenized.languages.take(starts).dictionary_decode(),
                "size": sizes.astype(np.int32),
                "phrase": pc.binary_join(to_list_array(phrase_words, sizes), b" "),
            }
            grouped = pa.table(columns).group_by(list(columns), use_threads=False)
            yield from grouped.aggregate([([], "count_all")]).to_batches()

    return (
        texts.mapInArrow(
            count_phrases, "lang binary, size int, phrase binary, count_all long"
        )
        .withColumns({name: F.col(name).cast("string") for name in PHRASE_KEY})
        .groupBy("lang", "size", "phrase")
        .agg(F.sum("count_all").alias("weight"))
    )


def _compute_node_flow(
    edges: DataFrame, short_segments: DataFrame, size: int
) -> DataFrame:
    """Compute each node's ``weight`` and the portion of it from segments ``ending`` there.

    An edge adds its weight to its prefix node. A segment ending in an edge ends at its suffix node.
    """
    outgoing = edges.select(
        "lang", first_words("phrase", size).alias("phrase"), "weight"
    )
    incoming = edges.filter("ending > 0").select(
        "lang", last_words("phrase", size), "ending"
    )
    endings = short_segments.select(*PHRASE_KEY, "weight").union(incoming)
    flows = outgoing.withColumn("ending", F.lit(0)).union(
        endings.withColumn("ending", F.col("weight"))
    )
    nodes = flows.groupBy(*PHRASE_KEY).agg(
        *(F.sum(name).alias(name) for name in ("weight", "ending"))
    )
    return nodes.select("lang", F.lit(size).alias("size"), "phrase", "weight", "ending")


def _compact_unary_paths(
    edges: DataFrame, nodes: DataFrame, edge_words: int
) -> DataFrame:
    """Merge edges at nodes whose entire flow uses one incoming and one outgoing edge.

    Pointer jumping resolves each edge to the start of its path in O(log n) iterations, where n is
    the longest path's length. Text enters a path only at its start, so paths are acyclic and never
    longer than a segment.
    """
    join_keys = ["lang", "node", "weight"]
    incoming = edges.select(
        "lang", last_words("phrase", edge_words - 1), "weight", "phrase"
    )
    predecessors = incoming.toDF(*join_keys, "back").join(
        nodes.drop("size").toDF(*join_keys), join_keys, "left_semi"
    )
    outgoing = edges.withColumn("node", first_words("phrase", edge_words - 1))
    pointers = outgoing.join(predecessors, join_keys, "left").select(
        *PHRASE_KEY,
        "weight",
        F.coalesce("back", "phrase").alias("back"),
        F.col("back").isNotNull().cast("long").alias("steps"),
        F.col("back").isNull().alias("settled"),
    )
    while (
        not (pointers := materialize(pointers, "pointers"))
        .filter("not settled")
        .isEmpty()
    ):
        next_hop = F.struct("back", "steps", "settled").alias("on")
        targets = pointers.select("lang", F.col("phrase").alias("back"), next_hop)
        joined = pointers.filter("not settled").join(targets, ["lang", "back"])
        updated_cols = "on.back", F.col("steps") + F.col("on.steps"), "on.settled"
        pointers = pointers.filter("settled").union(
            joined.select(*PHRASE_KEY, "weight", *updated_cols)
        )

    suffix_words = F.sort_array(
        F.collect_list(F.struct("steps", last_words("phrase", 1).alias("word")))
    )
    prefix_words = F.array(
        *(last_words(first_words("back", n), 1) for n in range(1, edge_words))
    )
    paths = pointers.groupBy("lang", "back", "weight").agg(suffix_words.alias("added"))
    return paths.select(
        "lang", F.concat(prefix_words, "added.word").alias("words"), "weight"
    )
