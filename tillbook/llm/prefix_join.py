"""Exhaustive cross-component similarity join for matches that per-bucket star edges miss.

A prefix filter (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008) prunes
documents that only share boilerplate. Large groups of remaining candidates are packed into blocks
of bounded size and compared block by block, so document pairs are never materialized as rows.
Verification compares the full shingle sets, using 64-bit shingle hashes rather than the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import to_list_array, parent_indices
from tillbook.llm.superminhash import shingle_sets
from tillbook.llm.texts import chunks
from tillbook.llm.union_find import stars_of_matrix
from tillbook.operators.relational import flag_members, lookup
from tillbook.workspace import materialize

# Documents are grouped into blocks once a prefix shingle occurs in at least this many documents.
_CROWD = 16
# Approximate maximum number of shingles per block, including a fixed overhead per document.
# Groups too small to fill several blocks are still split to increase parallelism.
_BLOCK_SHINGLES = 1 << 19
_MULTI_COMPONENT_MARKER = 8
_SHINGLES_PER_DOCUMENT = 256
_COLUMNS_AT_ONCE = 2048


def has_multiple_components() -> Column:
    return F.min("component_id") != F.max("component_id")


def links_between_components(
    docs: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return edges (``one``, ``other``) connecting all components that have similar documents.

    ``docs`` must have the columns ``doc_id``, ``component_id`` and ``text``.
    """
    doc_shingles = materialize(_shingle_sets(docs, shingle_words), "shingle-sets")
    prefixes = materialize(_prefixes(doc_shingles, percent), "prefixes")
    prefixes = materialize(_flag_majority(prefixes), "prefixes")
    assignments = materialize(_assign_blocks(prefixes), "homes")
    pairs = materialize(
        block_pairs(prefixes.join(assignments, "row"), percent), "block-pairs"
    )
    paired_blocks = pairs.select(F.explode(F.array("one", "other")).alias("block"))
    candidate_docs = doc_shingles.join(
        assignments.join(paired_blocks, "block", "left_semi"), "row"
    )
    blocks = candidate_docs.groupBy("block").agg(
        F.collect_list(F.struct("doc_id", "shingles"))
    )
    blocks = materialize(blocks, "blocks")

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_pairs = zip(batch["mine"], batch["theirs"])
            edges = np.hstack(
                [
                    _link_similar_pairs(left.values, right.values, percent)
                    for left, right in batch_pairs
                ]
            )
            yield pa.record_batch(list(edges), ["one", "other"])

    return (
        pairs.join(blocks.toDF("other", "theirs"), "other")
        .join(blocks.toDF("one", "mine"), "one")
        .mapInArrow(compare_blocks, "one long, other long")
    )


def _shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            shingles = to_list_array(*shingle_sets(chunk["text"], shingle_words)).view(
                pa.list_(pa.int64())
            )
            yield chunk.select(["doc_id", "component_id"]).append_column(
                "shingles", shingles
            )

    doc_shingles = docs.mapInArrow(
        extract_shingles, "doc_id long, component_id long, shingles array<long>"
    )
    size = F.size("shingles").cast("long")
    return doc_shingles.withColumns(
        {"row": F.monotonically_increasing_id(), "size": size}
    )


def _prefixes(doc_shingles: DataFrame, percent: int) -> DataFrame:
    """Return each document's prefix: the shingles that could be the rarest shared with a match.

    Only shingles that occur in multiple components are considered. ``rest`` counts these from the
    current shingle to the document's most frequent one, an upper bound on the overlap with such a
    match.
    """
    postings = doc_shingles.select(
        "row", "component_id", "size", F.explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), has_multiple_components().alias("mixed")
    )
    shared = lookup(
        postings, shingle_stats.where("mixed").drop("mixed"), ["shingle"], "inner"
    )
    frequency_window = Window.partitionBy("row").orderBy(F.desc("holders"), "shingle")
    ranked = shared.withColumn(
        "rest", F.row_number().over(frequency_window).cast("long")
    )
    return ranked.where(100 * F.col("rest") >= percent * F.col("size"))


def _flag_majority(prefixes: DataFrame) -> DataFrame:
    """For each shingle, flag the rows of the component with the most prefixes containing it."""
    component_counts = prefixes.groupBy("shingle", "component_id").count()
    top_component = F.max(F.struct("count", "component_id"))["component_id"].alias(
        "component_id"
    )
    majority_components = component_counts.groupBy("shingle").agg(top_component)
    return flag_members(
        prefixes, majority_components, majority_components.columns, "in_majority"
    )


def _assign_blocks(prefixes: DataFrame) -> DataFrame:
    """Assign each document a ``block`` by its rarest hot shingle, or its own if it has none."""
    hot_shingle = F.when(
        F.col("holders") >= _CROWD, F.struct("rest", "shingle", "in_majority")
    )
    rarest = F.max(hot_shingle)
    group_key = F.when(
        rarest.isNotNull(), F.xxhash64(rarest["shingle"], rarest["in_majority"])
    )
    docs = prefixes.groupBy("row", "size").agg(
        F.coalesce(group_key, "row").alias("home")
    )
    load_factor = F.sum(F.col("size") + _SHINGLES_PER_DOCUMENT) / _BLOCK_SHINGLES
    num_blocks = F.ceil(
        F.greatest(
            load_factor, F.least(load_factor, F.lit(1)) * _MULTI_COMPONENT_MARKER
        )
    )
    with_block_counts = lookup(
        docs, docs.groupBy("home").agg(num_blocks.alias("parts")), ["home"]
    )
    block = F.xxhash64("home", F.pmod(F.xxhash64("row"), "parts"))
    return with_block_counts.select("row", block.alias("block"))


def block_pairs(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return the block pairs (``one``, ``other``) that may contain cross-component matches."""

    def meets_threshold(overlap: Column, total_size: Column) -> Column:
        return (100 + percent) * overlap >= percent * total_size

    can_be_smaller = meets_threshold(F.col("rest"), 2 * F.col("size")).alias(
        "can_be_smaller"
    )
    bounds = prefixes.groupBy("shingle", "block", "in_majority", can_be_smaller).agg(
        F.max("rest").alias("rest"),
        F.min("size").alias("size"),
        F.when(~has_multiple_components(), F.min("component_id")).alias(
            "only_component"
        ),
    )
    bounds = materialize(bounds, "block-prefixes")
    join_condition = (
        (F.col("a.shingle") == F.col("b.shingle"))
        & F.coalesce(
            F.col("a.only_component") != F.col("b.only_component"), F.lit(True)
        )
        & meets_threshold(
            F.least("a.rest", "b.rest"), F.col("a.size") + F.col("b.size")
        )
    )

    def join_candidates(left: DataFrame, right: DataFrame) -> DataFrame:
        block_cols = "a.block", "b.block"
        joined = left.alias("a").join(right.alias("b"), join_condition)
        return joined.select(
            F.least(*block_cols).alias("one"), F.greatest(*block_cols).alias("other")
        )

    # In any match, one document is outside the majority component, and the smaller one meets the
    # threshold against a document of its own size. This prunes pairs of near duplicates that are
    # already clustered, and pairs of documents that both have a lot of unique text.
    minority = bounds.where(~F.col("in_majority"))
    is_smaller = F.col("can_be_smaller")
    larger_side_pairs = join_candidates(
        minority.where(~is_smaller), bounds.where(is_smaller)
    )
    return (
        join_candidates(minority.where(is_smaller), bounds)
        .union(larger_side_pairs)
        .distinct()
    )


def _link_similar_pairs(
    left: pa.StructArray, right: pa.StructArray, percent: int
) -> np.ndarray:
    """Return star edges spanning two blocks' similar pairs, using a matrix product for overlaps."""
    shingle_lists = [block.field("shingles") for block in (left, right)]
    sizes = [
        array.value_lengths().to_numpy().astype(np.int64) for array in shingle_lists
    ]
    shingles = [array.flatten().to_numpy() for array in shingle_lists]
    shared = pd.Index(np.intersect1d(*shingles))
    coords = [
        (parent_indices(n), shared.get_indexer(hashes))
        for n, hashes in zip(sizes, shingles)
    ]

    def build_incidence_matrix(side: int, start: int) -> np.ndarray:
        (doc_idx, col_idx), width = coords[side], min(
            _COLUMNS_AT_ONCE, len(shared) - start
        )
        in_range = (start <= col_idx) & (col_idx < start + width)
        matrix = np.zeros((len(sizes[side]), width), np.float32)
        matrix[doc_idx[in_range], col_idx[in_range] - start] = 1
        return matrix

    overlap = np.zeros((len(left), len(right)))
    for start in range(0, len(shared), _COLUMNS_AT_ONCE):
        overlap += build_incidence_matrix(0, start) @ build_incidence_matrix(1, start).T
    is_similar = (100 + percent) * overlap >= percent * np.add.outer(*sizes)
    doc_ids = (block.field("doc_id").to_numpy() for block in (left, right))
    return np.stack(stars_of_matrix(is_similar, *doc_ids))
