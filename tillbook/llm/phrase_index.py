"""A positional inverted index of a corpus, for phrase search and benchmark decontamination.

The corpus is split into segments of a few megabytes. The index stores one posting list per segment
and word, so list size is bounded by segment size even for frequent words. A search joins each
phrase to the segments containing its rarest word, subtracts that word's offset in the phrase from
its positions, and intersects the result with the postings of the next rarest words. Postings for
frequent words are fetched only for the remaining candidate phrases and segments. Phrases stay in a
DataFrame throughout. Regardless of their number, the index is scanned once for frequencies, once
for rare words and once for candidates.

Words are split on ASCII whitespace, punctuation and control characters, with A-Z lowercased. A null
text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm import varints
from tillbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    iter_batch_slices,
    stable_argsort,
)
from tillbook.llm.frames import cogroup
from tillbook.llm.texts import (
    CHUNK_BYTES,
    NON_ALPHANUMERIC,
    chunks,
    corpus_bytes,
    numbered_chunks,
    split_words,
    text_bytes,
)
from tillbook.operators.relational import lookup, pick, broadcast_or_materialize
from tillbook.workspace import materialize, make_scratch_path, working_space

WINDOW_WORDS = 10
QUERY_BLOCK_BYTES = 4 << 20

# Each segment has one row per word, plus a sentinel row (the empty word) listing its documents.
_INDEX_SCHEMA = (
    "segment long, word binary, count long, positions binary, "
    "doc_ids array<long>, lengths array<long>"
)
_DOCUMENTS_SENTINEL = b""
_COGROUP_KEYS = ["segment", "block"]
_RAREST_WORDS = 3
_MATCHES_SCHEMA = (
    "segment long, place long, doc_id long, item_id string, start long, stop long"
)
_PHRASE_BATCH_SIZE = 1 << 16
_CANDIDATE_BATCH_SIZE = 1 << 20


def write_index(
    docs: DataFrame, path: str, segment_bytes: int = 2 * CHUNK_BYTES
) -> DataFrame:
    """Index every word in ``docs``, write it to a new ``path``, and return the stored index."""

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, chunk in numbered_chunks(batches, segment_bytes):
            words = split_words(chunk["text"], NON_ALPHANUMERIC)
            counts = np.bincount(words.codes)
            positions = varints.pack(
                varints.delta_encode(stable_argsort(words.codes), counts), counts
            )
            postings = pa.table(
                {"word": words.vocabulary, "count": counts, "positions": positions}
            )
            doc_count = np.array([len(chunk)])
            ids = to_list_array(chunk["doc_id"], doc_count)
            lengths = to_list_array(words.lengths, doc_count)
            documents = pa.table(
                {"word": [_DOCUMENTS_SENTINEL], "doc_ids": ids, "lengths": lengths}
            )
            rows = pa.concat_tables([postings, documents], promote_options="default")
            yield from rows.add_column(
                0, "segment", [np.full(len(rows), segment)]
            ).to_batches()

    corpus_bytes(docs).mapInArrow(build_segments, _INDEX_SCHEMA).write.parquet(path)
    return read_index(docs.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(path)


def search(
    index: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Search the corpus for phrases from ``items``, which has ``item_id`` and ``text`` columns.

    Each sequence of ``window`` consecutive words in an item is a phrase. A shorter item is a single
    phrase, and an item without words has none. A phrase matches when its words appear in order with
    at most ``slop`` intervening words in total.

    Returns ``doc_id``, ``item_id`` as a string, and word positions ``start`` to ``stop``
    (exclusive). Overlapping matches of the same item are merged. ``segment`` and ``place``
    distinguish documents with the same id. Items are hash-partitioned into blocks of about
    ``block_bytes``, and a task holds one block's phrases and one segment's postings at a time.
    """
    words = materialize(_item_words(items, block_bytes), "item-words")
    word_counts = pick(
        index.select("segment", "word", "count"),
        words.select("word").distinct(),
        ["word"],
    )
    word_counts = materialize(word_counts, "held-words")
    phrases = materialize(_phrases(words, word_counts, window), "phrases")
    candidates = materialize(
        _candidate_segments(index, word_counts, phrases, slop), "candidates"
    )
    return materialize(_matches(index, candidates, slop), "matches")


def contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Measure each row's overlap with the benchmark; see :func:`search`.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), the sorted distinct
    ``item_ids`` as strings, and the ``matches``. Items with a null id count towards ``n_hit`` but
    are omitted from ``item_ids``. Rows with a null or duplicate ``doc_id`` are evaluated
    independently. Texts are never truncated and extra columns are ignored. An empty corpus returns
    no rows, and an empty benchmark produces no hits.
    """
    spark = docs.sparkSession
    with working_space(spark, "contamination") as persist_result:
        index = write_index(docs, make_scratch_path(spark, "index"))
        matches = F.sort_array(F.collect_set(F.struct("start", "stop", "item_id")))
        hits = search(index, benchmark, window, slop).groupBy("segment", "place")
        hits = hits.agg(matches.alias("matches"))
        exploded_docs = F.posexplode(F.arrays_zip("doc_ids", "lengths")).alias(
            "place", "document"
        )
        doc_matches = index.select("segment", exploded_docs).join(
            hits, ["segment", "place"], "left"
        )
        doc_matches = doc_matches.withColumn(
            "matches", F.coalesce("matches", F.array())
        )
        item_ids = F.array_sort(F.array_distinct(F.array_compact("matches.item_id")))
        return persist_result(
            doc_matches.select(
                F.col("document.doc_ids").alias("doc_id"),
                F.col("document.lengths").alias("n_words"),
                _count_covered_positions(F.col("matches")).alias("n_hit"),
                item_ids.alias("item_ids"),
                "matches",
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop rows that contain a benchmark phrase, preserving all columns.

    Each row is evaluated on its own text, so duplicate rows are either all kept or all dropped.
    """
    spark = docs.sparkSession
    row_key = F.xxhash64(docs["doc_id"], docs["text"])
    with working_space(spark, "contaminated") as persist_result:
        keyed_docs = docs.select(row_key.alias("doc_id"), "text")
        index = write_index(keyed_docs, make_scratch_path(spark, "index"))
        contaminated_keys = persist_result(
            search(index, benchmark, window, slop).select("doc_id").distinct()
        )
    contaminated_keys = broadcast_or_materialize(contaminated_keys)
    return docs.join(
        contaminated_keys, row_key == contaminated_keys["doc_id"], "left_anti"
    )


def _count_covered_positions(matches: Column) -> Column:
    """Count the positions covered by at least one range. Ranges must be sorted by start."""

    def make_state(covered: Column, max_stop: Column) -> Column:
        return F.struct(
            covered.cast("long").alias("covered"), max_stop.cast("long").alias("reach")
        )

    def add_match(acc: Column, match: Column) -> Column:
        max_stop = F.greatest(acc["reach"], match["stop"])
        return make_state(
            acc["covered"] + max_stop - F.greatest(acc["reach"], match["start"]),
            max_stop,
        )

    return F.aggregate(matches, make_state(F.lit(0), F.lit(0)), add_match)["covered"]


def _item_words(items: DataFrame, block_bytes: int) -> DataFrame:
    """Explode items to one row per ``word``, with ``block``, ``item``, ``item_id`` and ``place``."""
    texts = items.select(F.col("item_id").cast("string"), text_bytes().alias("text"))
    n_blocks = (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // block_bytes + 1

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            vocabulary, codes, lengths = split_words(chunk["text"], NON_ALPHANUMERIC)
            words = to_list_array(vocabulary.take(codes), lengths)
            yield pa.record_batch({"item_id": chunk["item_id"], "words": words})

    block = F.pmod(F.xxhash64("item"), F.lit(n_blocks)).alias("block")
    return (
        texts.mapInArrow(tokenize_batches, "item_id string, words array<binary>")
        .withColumn("item", F.monotonically_increasing_id())
        .select(block, "item", "item_id", F.posexplode("words").alias("place", "word"))
    )


def _phrases(words: DataFrame, word_counts: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct phrases whose words are all indexed, with ``terms`` in order."""

    def with_offset(term: Column, offset: Column) -> Column:
        return F.struct(
            term.uses.alias("uses"), offset.alias("offset"), term.word.alias("word")
        )

    phrase_window = (
        Window.partitionBy("item").orderBy("place").rowsBetween(0, window - 1)
    )
    return (
        lookup(
            words,
            word_counts.groupBy("word").agg(F.sum("count").alias("uses")),
            ["word"],
        )
        .withColumn(
            "terms", F.collect_list(F.struct("uses", "word")).over(phrase_window)
        )
        .filter((F.size("terms") == window) | (F.col("place") == 0))
        .filter(F.forall("terms.uses", F.isnotnull))
        .select(
            "block", "item", "item_id", F.transform("terms", with_offset).alias("terms")
        )
        .distinct()
        .withColumn("phrase", F.monotonically_increasing_id())
    )


def _fetch_postings(
    index: DataFrame, phrases: DataFrame, words: Column | str
) -> DataFrame:
    """Return the index rows for the phrases' ``words``, once per block that needs them."""
    return pick(
        index,
        phrases.select("block", F.explode(words).alias("word")).distinct(),
        ["word"],
    )


def _candidate_segments(
    index: DataFrame, word_counts: DataFrame, phrases: DataFrame, slop: int
) -> DataFrame:
    """Pair each phrase with every ``segment`` where its rarest words occur at matching offsets."""

    def intersect_postings(queries: pa.Table, rows: pa.Table) -> pa.Table:
        probes = _Phrases.of(queries)
        is_candidate = np.zeros(len(queries), bool)
        for phrase, _ in _candidates(probes, _Postings(rows, probes.vocabulary), slop):
            is_candidate[phrase] = True
        return queries.select(["segment", "phrase"]).filter(is_candidate)

    rarest_terms = F.slice(F.sort_array("terms"), 1, _RAREST_WORDS).alias("terms")
    probes = phrases.select("block", "phrase", rarest_terms).withColumn(
        "word", F.col("terms")[0].word
    )
    queries = (
        word_counts.select("segment", "word")
        .join(broadcast_or_materialize(probes), "word")
        .drop("word")
    )
    rows = _fetch_postings(
        index.select("segment", "word", "positions"), probes, "terms.word"
    )
    candidates = cogroup(queries, rows, *_COGROUP_KEYS).applyInArrow(
        intersect_postings, "segment long, phrase long"
    )
    return lookup(candidates, phrases, ["phrase"], "inner")


@dataclass(frozen=True)
class _Phrases:
    """Full or partial phrases, stored as slices of flat word ``codes`` and ``offsets`` arrays."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    first: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> _Phrases:
        term_lists = rows["terms"].combine_chunks()
        terms = term_lists.flatten()
        lengths = term_lists.value_lengths().to_numpy().astype(np.int64)
        words = terms.field("word").dictionary_encode()
        offsets = terms.field("offset").to_numpy()
        starts = lengths_to_offsets(lengths)[:-1]
        return cls(words.dictionary, words.indices.to_numpy(), offsets, starts, lengths)

    def word(self, phrase: np.ndarray, term: np.ndarray) -> np.ndarray:
        return self.codes[self.first[phrase] + term]

    def offset(self, phrase: np.ndarray, term: np.ndarray) -> np.ndarray:
        return self.offsets[self.first[phrase] + term]


class _Postings:
    """One segment's posting lists for the words in a block of phrases."""

    def __init__(self, rows: pa.Table, vocabulary: pa.Array):
        columns = {
            "code": pc.index_in(rows["word"], vocabulary),
            "positions": rows["positions"],
        }
        rows = pa.table(columns).drop_null().sort_by("code")
        codes = rows["code"].to_numpy().astype(np.int64)
        deltas, lengths = varints.unpack(rows["positions"])
        self.counts = np.zeros(len(vocabulary), np.int64)
        self.counts[codes] = lengths
        self._starts = lengths_to_offsets(self.counts)
        self._positions = varints.delta_decode(deltas, lengths)
        keys = np.repeat(codes, lengths) << 32 | self._positions
        self._keys = np.append(keys, len(vocabulary) << 32)

    def positions(self, words: np.ndarray) -> np.ndarray:
        return self._positions[concat_ranges(self._starts[words], self.counts[words])]

    def next(self, words: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each word's first position at or after the given one, or 2**31 if there is none."""
        base = words.astype(np.int64) << 32
        return np.minimum(
            self._keys[self._keys.searchsorted(base + positions)] - base, 1 << 31
        )


def _matches(index: DataFrame, candidates: DataFrame, slop: int) -> DataFrame:
    def search_segment(queries: pa.Table, rows: pa.Table) -> pa.Table:
        documents = rows.filter(pc.field("doc_ids").is_valid())
        doc_offsets = lengths_to_offsets(documents["lengths"][0].values.to_numpy())
        phrases = _Phrases.of(queries)
        postings = _Postings(rows, phrases.vocabulary)
        _, item_rows, item_indices = np.unique(queries["item"].to_numpy(), True, True)
        spans = [np.empty((3, 0), np.int64)]
        for phrase, start in _candidates(phrases, postings, slop):
            stop = _earliest_match_ends(phrases, postings, phrase, start)
            document_end = doc_offsets[doc_offsets.searchsorted(start, "right")]
            is_match = stop <= np.minimum(
                start + phrases.length[phrase] + slop, document_end
            )
            spans.append(
                _merge_overlapping_spans(
                    item_indices[phrase[is_match]], start[is_match], stop[is_match]
                )
            )
        item, start, stop = _merge_overlapping_spans(*np.hstack(spans))
        doc_indices = doc_offsets.searchsorted(start, "right") - 1
        return pa.table(
            {
                "segment": pa.repeat(rows["segment"][0], len(doc_indices)),
                "place": doc_indices,
                "doc_id": documents["doc_ids"][0].values.take(doc_indices),
                "item_id": queries["item_id"].take(item_rows[item]),
                "start": start - doc_offsets[doc_indices],
                "stop": stop - doc_offsets[doc_indices],
            }
        )

    segment_blocks = materialize(candidates.select(*_COGROUP_KEYS).distinct(), "shares")
    segments = pick(index, segment_blocks.select("segment").distinct(), ["segment"])
    rows = _fetch_postings(
        segments, candidates, F.array_append("terms.word", _DOCUMENTS_SENTINEL)
    )
    cogrouped = cogroup(
        candidates, pick(rows, segment_blocks, _COGROUP_KEYS), *_COGROUP_KEYS
    )
    return cogrouped.applyInArrow(search_segment, _MATCHES_SCHEMA)


def _candidates(
    phrases: _Phrases, postings: _Postings, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield phrase indices and starts where every word is at its offset or up to ``slop`` later."""
    for phrase_batch in iter_batch_slices(
        np.ones_like(phrases.length), _PHRASE_BATCH_SIZE
    ):
        phrase_indices = np.arange(phrase_batch.start, phrase_batch.stop)
        # Pad shorter phrases to a uniform length by repeating their last word.
        terms = np.minimum(
            np.arange(phrases.length.max()), phrases.length[phrase_batch, None] - 1
        )
        counts = postings.counts[phrases.word(phrase_indices[:, None], terms)]
        has_all_words = counts.all(axis=1)
        phrase_indices = phrase_indices[has_all_words]
        terms = terms[has_all_words]
        counts = counts[has_all_words]
        terms = np.take_along_axis(terms, counts.argsort(axis=1), axis=1)
        offsets = phrases.offset(phrase_indices[:, None], terms)
        min_counts = counts.min(axis=1)
        for batch in iter_batch_slices(min_counts * (slop + 1), _CANDIDATE_BATCH_SIZE):
            row = batch.start + parent_indices(min_counts[batch])
            rarest_positions = postings.positions(
                phrases.word(phrase_indices[batch], terms[batch, 0])
            )
            starts = np.maximum(
                (rarest_positions - offsets[row, 0])[:, None] - np.arange(slop + 1), 0
            )
            keys = np.sort((row[:, None] << 32 | starts).ravel())
            row, start = np.divmod(keys[run_start_mask(keys)], 1 << 32)
            for rank in range(terms.shape[1]):
                offset = offsets[row, rank]
                next_positions = postings.next(
                    phrases.word(phrase_indices[row], terms[row, rank]), start + offset
                )
                within_slop = next_positions <= start + offset + slop * (offset > 0)
                row, start = row[within_slop], start[within_slop]
            yield phrase_indices[row], start


def _earliest_match_ends(
    phrases: _Phrases, postings: _Postings, phrase: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Return the earliest exclusive end position of an in-order match for each phrase."""
    stop, length = start + 1, phrases.length[phrase]
    for offset in range(1, length.max(initial=0)):
        active = offset < length
        stop[active] = (
            postings.next(phrases.word(phrase[active], offset), stop[active]) + 1
        )
    return stop


def _merge_overlapping_spans(
    item: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    starts = np.sort(item << 32 | start)
    stops = np.sort(item << 32 | stop)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= stops[:-1]
    item, start = np.divmod(starts[is_boundary[:-1]], 1 << 32)
    return np.stack([item, start, stops[is_boundary[1:]] - (item << 32)])
