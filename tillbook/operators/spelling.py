"""Fuzzy join that finds all pairs within edit distance two, without a cross join.

Each reference string is split into segments. Two edits affect at most two segments, so a matching
string contains all the others unchanged. Omitting each pair of segments gives a signature (a
blocking key), and only strings that share a signature are compared. A signature covers most of the
string, so common suffixes such as "Chemists" do not create large buckets, and the number of
signatures does not grow with string length.

Strings that differ only within two segments, such as a long prefix with a short code, still cause
skew on one signature. These hot signatures are refined by also hashing every variant of the
omitted text with up to two characters deleted.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.relational import (
    parse_or_drop,
    lookup,
    broadcast_or_materialize,
    repartition_across_cores,
)
from tillbook.workspace import materialize

MAX_EDIT_DISTANCE = 2
NUM_SEGMENTS = 12


def find_fuzzy_matches(
    queries: DataFrame, reference: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``queries.text`` and ``reference.match`` pairs within ``MAX_EDIT_DISTANCE``.

    Both sides must have equal ``keys``. The Levenshtein distance counts insertions, deletions and
    substitutions of code points.
    """
    distance = F.levenshtein("text", "match", MAX_EDIT_DISTANCE)
    scored_pairs = parse_or_drop(
        generate_candidate_pairs(queries, reference, keys), distance=distance
    )
    return scored_pairs.filter(F.col("distance") >= 0).distinct()


def generate_candidate_pairs(
    queries: DataFrame, reference: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return candidate pairs, with one row per shared signature."""
    length_delta = F.explode(F.lit([-1, 0, 1]))
    texts = repartition_across_cores(queries.select(*keys, "text").distinct())
    texts = texts.withColumn("first_grew", length_delta).withColumn(
        "second_grew", length_delta
    )
    reference_texts = repartition_across_cores(reference.select(*keys, "match"))
    probes = _generate_signatures(
        texts, keys, "text", F.col("first_grew"), F.col("second_grew")
    )
    index = _generate_signatures(reference_texts, keys, "match", F.lit(0), F.lit(0))
    # Spark's size estimate ignores the number of signatures per string, so materialize the probes
    # to get their actual size, and prevent the index from being broadcast.
    probes = materialize(probes, "probes")
    hot_signatures = materialize(_find_hot_signatures(probes), "crowded-signatures")
    if not hot_signatures.isEmpty():
        probes = materialize(_refine_signatures(probes, hot_signatures), "probes")
        index = _refine_signatures(index, hot_signatures)
    probes = probes.drop("left_out")
    index = index.drop("left_out").hint("merge")
    return lookup(index, probes, ["signature", *keys], "inner").select(
        *keys, "text", "match"
    )


def _find_hot_signatures(probes: DataFrame) -> DataFrame:
    """Find signatures with so many probes that comparing pairs costs more than refining them."""
    num_variants = F.max(F.length("left_out")) ** 2 / 2
    flagged = probes.groupBy("signature").agg(
        (F.count("*") > 8 + num_variants / 4).alias("crowded")
    )
    return flagged.filter("crowded")


def _refine_signatures(df: DataFrame, hot_signatures: DataFrame) -> DataFrame:
    """Split hot signatures by rehashing them with each deletion variant of the omitted text.

    Strings within two edits of each other share a variant with at most two deletions from each.
    """
    omitted = F.col("left_out")
    length = F.when(F.col("crowded"), F.length("left_out")).otherwise(0)
    first_pos = F.col("early")
    second_pos = F.col("late")
    middle = F.substring(omitted, first_pos + 1, second_pos - first_pos - 1)
    variant = F.concat(
        F.left(omitted, first_pos - 1),
        middle,
        F.substring(omitted, second_pos + 1, length),
    )
    return (
        df.join(broadcast_or_materialize(hot_signatures), "signature", "left")
        .withColumn("late", F.explode(F.sequence(F.lit(0), length)))
        .withColumn(
            "early",
            F.explode(F.sequence(F.lit(0), F.greatest(second_pos - 1, F.lit(0)))),
        )
        .withColumn("signature", F.xxhash64("signature", variant))
        .select(*df.drop("left_out").columns)
    )


def _generate_signatures(
    df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    first_delta: Column,
    second_delta: Column,
) -> DataFrame:
    """Generate a signature for each pair of omitted segments.

    Signatures describe the string before those segments changed length by the given deltas.
    """
    original_length = F.length(text_col) - first_delta - second_delta
    first, second = F.col("first"), F.col("second")

    def segment_start(segment: Column) -> Column:
        return (segment * original_length.cast("long") / NUM_SEGMENTS).cast("int")

    boundaries = [
        F.lit(0),
        segment_start(first),
        segment_start(first + 1) + first_delta,
        segment_start(second) + first_delta,
        segment_start(second + 1) + first_delta + second_delta,
        F.length(text_col),
    ]
    substrings = [
        F.substring(text_col, start + 1, end - start)
        for start, end in pairwise(boundaries)
    ]
    signature = F.xxhash64(original_length, first, second, *substrings[0::2]).alias(
        "signature"
    )
    return (
        df.filter(original_length >= 0)
        .withColumn("first", F.explode(F.sequence(F.lit(0), F.lit(NUM_SEGMENTS - 2))))
        .withColumn("second", F.explode(F.sequence(first + 1, F.lit(NUM_SEGMENTS - 1))))
        .filter((boundaries[1] <= boundaries[2]) & (boundaries[3] <= boundaries[4]))
        .select(
            *keys, text_col, signature, F.concat(*substrings[1::2]).alias("left_out")
        )
    )
