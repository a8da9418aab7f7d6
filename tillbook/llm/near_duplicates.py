"""Near-duplicate detection based on the Jaccard similarity of word shingles.

1. Compute a SuperMinHash signature for each document. Documents with identical shingle sets are
   linked immediately, and only one representative continues to the next step.
2. Assign documents to LSH buckets by signature band. Each document is compared, using full shingle
   sets, only with the lowest id in its bucket, so comparisons grow linearly with cluster size.
3. Other members of a bucket that end up in different components may still match each other.
   :mod:`tillbook.llm.prefix_join` resolves these exactly, without capping bucket sizes or
   generating all pairs.
4. Compute connected components from the edges with union-find.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm import superminhash
from tillbook.llm.arrays import to_list_array
from tillbook.llm.prefix_join import links_between_components, has_multiple_components
from tillbook.llm.texts import chunks, corpus_bytes
from tillbook.llm.union_find import components, with_component
from tillbook.operators.relational import (
    lookup,
    bloom_prefilter,
    broadcast_or_materialize,
)
from tillbook.workspace import materialize, working_space

_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings. ``percent`` is the minimum Jaccard similarity for a match.

    With the default bands, the false negative rate at exactly 80% is below one in twenty million.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_slots: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.bands * self.band_slots <= superminhash.MAX_SLOTS:
            raise ValueError(
                f"a signature has from 1 to {superminhash.MAX_SLOTS} slots"
            )


def near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Words are split on ASCII whitespace, with A-Z lowercased. Each component is identified by its
    lowest id, which is the one kept. Texts without words are never linked. Rows with a null id are
    not linked either, and get a null component. Rows with the same id share a component.
    Texts are never truncated, extra columns are ignored, and empty input returns no rows.
    """
    texts = corpus_bytes(docs)
    with working_space(docs.sparkSession, "near-duplicates") as persist_result:
        signatures = materialize(_compute_signatures(texts, similarity), "signatures")
        representatives, duplicate_edges = _split_exact_duplicates(signatures)
        bucket_members = materialize(_shared_buckets(representatives), "buckets")
        candidate_texts = materialize(
            _select_texts_by_id(texts, bucket_members), "texts"
        )

        candidate_pairs = bucket_members.select(
            F.col("lowest").alias("one"), F.col("doc_id").alias("other")
        )
        candidate_pairs = candidate_pairs.filter(F.col("one") != F.col("other"))
        edges = duplicate_edges.union(
            _verify(candidate_pairs, candidate_texts, similarity)
        )
        component_map = components(materialize(edges, "links"))

        unresolved = materialize(
            _unresolved_candidates(bucket_members, component_map), "unsettled"
        )
        if not unresolved.isEmpty():
            extra_edges = links_between_components(
                candidate_texts.join(unresolved, "doc_id"),
                similarity.shingle_words,
                similarity.percent,
            )
            extra_edges = materialize(extra_edges, "links")
            if not extra_edges.isEmpty():
                component_map = components(extra_edges.union(component_map))

        clustered = with_component(
            signatures.select("doc_id", "n_shingles"), component_map, "doc_id"
        )
        return persist_result(
            clustered.withColumn(
                "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the lowest id in each component, preserving all columns.

    Rows with the same id and text are deduplicated. Only rows with a duplicate id need this check.
    """
    id_counts = near_duplicates(docs, similarity).groupBy("doc_id", "kept").count()
    flagged_ids = materialize(id_counts.filter("count > 1 OR NOT kept"), "unusual-ids")

    def filter_by_ids(id_df: DataFrame, how: str) -> DataFrame:
        ids = broadcast_or_materialize(id_df.select(F.col("doc_id").alias("listed_id")))
        return docs.join(ids, docs["doc_id"].eqNullSafe(ids["listed_id"]), how)

    deduplicated = filter_by_ids(
        flagged_ids.filter("kept"), "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return filter_by_ids(flagged_ids, "left_anti").union(deduplicated)


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = similarity.bands
        for chunk in chunks(batches, _CHUNK_BYTES):
            shingles, sizes = superminhash.shingle_sets(
                chunk["text"], similarity.shingle_words
            )
            signatures = superminhash.signatures(
                shingles, sizes, bands * similarity.band_slots
            )
            keys = superminhash.band_keys(signatures, bands)
            digests = map(
                xxhash.xxh3_128_digest, np.split(shingles, np.cumsum(sizes)[:-1])
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": sizes,
                    "digest": pa.array(digests, pa.binary()),
                    "buckets": to_list_array(keys.ravel(), np.full(len(keys), bands)),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    return texts.mapInArrow(hash_batches, schema)


def _split_exact_duplicates(signed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id document per distinct shingle set, and the edges to its duplicates."""
    valid_docs = signed.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    representatives = valid_docs.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("rows"),
        F.first("buckets").alias("buckets"),
    )
    representatives = materialize(representatives, "sets")
    duplicates = representatives.filter(F.col("rows") > 1).select(
        "digest", F.col("doc_id").alias("one")
    )
    return representatives, valid_docs.join(duplicates, "digest").select(
        "one", F.col("doc_id").alias("other")
    )


def _shared_buckets(representatives: DataFrame) -> DataFrame:
    """Return the members of each multi-member ``bucket``, along with its ``lowest`` id."""
    members = representatives.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.min("doc_id").alias("lowest"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    shared_buckets = materialize(shared_buckets, "shared-buckets")
    return bloom_prefilter(members, shared_buckets, "bucket").join(
        shared_buckets, "bucket"
    )


def _select_texts_by_id(texts: DataFrame, id_df: DataFrame) -> DataFrame:
    ids = id_df.select("doc_id").distinct()
    return (
        bloom_prefilter(texts, id_df, "doc_id")
        .join(ids, "doc_id", "left_semi")
        .distinct()
    )


def _verify(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the (``one``, ``other``) pairs whose unhashed shingles meet the Jaccard threshold."""
    shingle_size = similarity.shingle_words
    threshold = similarity.percent

    def build_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
        )

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cached_text, left_set = None, set()
        for batch in batches:
            is_similar = []
            for left, right in zip(batch["one_text"], batch["other_text"]):
                if (text := left.as_py()) != cached_text:
                    cached_text, left_set = text, build_shingles(text)
                right_set = build_shingles(right.as_py())
                overlap = len(left_set & right_set)
                is_similar.append(
                    100 * overlap
                    >= threshold * max(len(left_set) + len(right_set) - overlap, 1)
                )
            yield batch.select(["one", "other"]).filter(is_similar)

    return (
        pairs.distinct()
        .join(texts.toDF("other", "other_text"), "other")
        .join(texts.toDF("one", "one_text"), "one")
        .mapInArrow(filter_similar_pairs, "one long, other long")
    )


def _unresolved_candidates(members: DataFrame, component_map: DataFrame) -> DataFrame:
    """Return documents that share a bucket with an uncompared document from another component."""
    candidates = members.filter(
        (F.col("members") > 2) & (F.col("doc_id") != F.col("lowest"))
    )
    candidates = with_component(
        candidates.select("bucket", "doc_id"), component_map, "doc_id"
    )
    mixed_buckets = (
        candidates.groupBy("bucket")
        .agg(has_multiple_components().alias("mixed"))
        .filter("mixed")
    )
    return (
        lookup(candidates, mixed_buckets, ["bucket"], "left_semi")
        .drop("bucket")
        .distinct()
    )
