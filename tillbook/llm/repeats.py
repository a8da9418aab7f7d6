"""Exact substring deduplication using a distributed merge sort of suffixes.

Each task sorts the anchored suffixes of its texts (see :mod:`tillbook.llm.suffixes`),
range-partitions the run at sampled splitters, and shuffles the front-coded parts. Each bucket
merges its runs with a loser tree, producing its range of the suffix array along with the longest
common prefixes (LCP) of adjacent suffixes, which identify the repeated windows. Bytes are compared
rather than hashes, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched
from math import ceil, log

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm import suffix_runs
from tillbook.llm.frames import get_shuffle_partitions
from tillbook.llm.suffix_runs import PARTS_SCHEMA, RUN_SUFFIXES, Run
from tillbook.llm.suffixes import SortPlan, iter_anchored_suffixes
from tillbook.llm.texts import chunks, concat_texts, text_bytes
from tillbook.operators.relational import bloom_split
from tillbook.workspace import materialize, working_space

WINDOW_BYTES = 200

_RUN_BYTES = 8 << 20
_EXCERPT_BYTES = 32 << 10
_SAMPLES_PER_RANGE = 24
# Splitters and hot keys are sent to every task, so their counts are capped.
_MOST_RANGES = 1 << 13
_MAX_HOT_KEYS = 1 << 16


@dataclass(frozen=True)
class BucketingConfig:
    """Target number of suffixes per bucket, and the fraction of text sampled to size the buckets.

    A run is split into at most ``fan_out`` parts. If there are more buckets than that, parts are
    merged and split again in intermediate stages, so they stay long enough to encode efficiently.
    """

    bucket_suffixes: int = 60_000
    sample_fraction: float = 1 / 64
    fan_out: int = 1 << 14


def repeat_report(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    balance: BucketingConfig = BucketingConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, repeated ``spans`` and remaining ``kept`` bytes.

    A byte is repeated if it lies in a window of ``window_bytes`` that also occurs at another
    position, in the same text or another. All occurrences count, including the first and those in
    duplicate rows or rows with a null id. Spans are maximal ``[start, stop)`` ranges. Null text is
    treated as empty, and long texts are not truncated. Other columns are ignored, and empty input
    returns no rows.
    """
    text = text_bytes("row.text")
    spans = F.col("spans")
    return _with_spans(docs.select("doc_id", "text"), window_bytes, balance).select(
        "row.doc_id",
        F.length(text).cast("long").alias("n_bytes"),
        spans,
        _remove_spans(text, spans, whole_characters=False).alias("kept"),
    )


def remove_repeats(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    balance: BucketingConfig = BucketingConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """Remove repeated spans from ``text``, preserving all columns.

    A multi-byte character split by a span boundary is removed entirely. Rows whose entire text is
    repeated are dropped; null and empty texts are left unchanged. When a text is shortened, its new
    character count is written to ``length_column``.
    """
    joined = _with_spans(docs, window_bytes, balance)
    text = F.col("row.text")
    spans = F.col("spans")
    trimmed_text = _remove_spans(
        F.when(F.size(spans) > 0, text_bytes(text)), spans, whole_characters=True
    )
    single_span_bytes = F.when(F.size(spans) == 1, spans[0]["stop"] - spans[0]["start"])
    retained = joined.filter(
        text.isNull() | ~single_span_bytes.eqNullSafe(F.octet_length(text))
    )
    trimmed = retained.select("row", trimmed_text.cast("string").alias("rest"))
    row = F.col("row").withField("text", F.coalesce("rest", "row.text"))
    if length_column:
        length = F.coalesce(F.length("rest"), F.col("row")[length_column])
        row = row.withField(
            length_column, length.cast(docs.schema[length_column].dataType)
        )
    return trimmed.select(row.alias("row")).select("row.*")


def _with_spans(
    docs: DataFrame, window_bytes: int, balance: BucketingConfig
) -> DataFrame:
    """Return each ``row`` struct with its ``spans``. Most rows without spans skip the shuffle."""
    if not 1 <= window_bytes < 1 << 15:
        raise ValueError("the window must have from 1 to 32,767 bytes")
    text = text_bytes(docs["text"])
    doc_id = F.coalesce(docs["doc_id"].cast("long"), F.lit(0))
    digest = F.xxhash64(text)
    texts = docs.select(doc_id.alias("doc"), digest.alias("digest"), text.alias("text"))
    with working_space(docs.sparkSession, "repeats") as persist_result:
        plan = _build_sort_plan(texts, window_bytes, balance)
        parts = _sorted_parts(texts, plan, balance.fan_out)
        doc_spans = persist_result(_spans_by_text(_repeated_spans(parts, plan)))
    rows = docs.select(
        F.struct(docs["*"]).alias("row"), doc_id.alias("doc"), digest.alias("digest")
    )
    candidates, unmatched = bloom_split(rows, doc_spans, "doc")
    result = candidates.join(doc_spans, ["doc", "digest"], "left").select(
        "row", "spans"
    )
    result = result.union(unmatched.select("row", F.lit(None)))
    return result.withColumn("spans", F.coalesce("spans", F.array()))


def _build_sort_plan(
    texts: DataFrame, window_bytes: int, balance: BucketingConfig
) -> SortPlan:
    """Detect hot keys level by level, then choose splitters that balance the buckets."""
    starts = F.sequence(F.lit(1), F.length("text") + 1, F.lit(_EXCERPT_BYTES))
    excerpts = texts.select("text", F.explode(starts).alias("start"))
    excerpt = F.substring(
        "text", F.col("start"), _EXCERPT_BYTES + window_bytes - 1
    ).alias("text")
    sample = materialize(
        excerpts.sample(balance.sample_fraction, 1).select(excerpt), "sample"
    )
    samples_per_bucket = balance.bucket_suffixes * balance.sample_fraction

    plan = SortPlan(window_bytes)
    while True:
        keys = materialize(_keys(sample, plan).distinct(), "keys")
        hot_keys = (
            keys.filter(F.length("key") < window_bytes)
            .groupBy("key")
            .count()
            .filter(F.col("count") > samples_per_bucket / 4)
            .orderBy(F.desc("count"), "key")
            .limit(_MAX_HOT_KEYS - len(plan.crowded))
            .collect()
        )
        if not hot_keys:
            break
        plan = replace(
            plan, crowded=plan.crowded | {bytes(row.key) for row in hot_keys}
        )

    num_samples = max(keys.count(), 1)
    num_buckets = ceil(num_samples / samples_per_bucket)
    buckets_per_range = ceil(num_buckets / _MOST_RANGES)
    num_ranges = ceil(num_buckets / buckets_per_range)
    key_sample = keys.select("key").sample(
        min(num_ranges * _SAMPLES_PER_RANGE / num_samples, 1.0), 1
    )
    sorted_keys = sorted(key_sample.toArrow()["key"].to_pylist())
    step = len(sorted_keys) // num_ranges + 1
    return replace(
        plan, splitters=tuple(sorted_keys[step::step]), lanes=buckets_per_range
    )


def _keys(texts: DataFrame, plan: SortPlan) -> DataFrame:
    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            data, offsets = concat_texts(chunk["text"])
            for suffixes in batched(
                iter_anchored_suffixes(data, offsets, plan), RUN_SUFFIXES
            ):
                context_hashes = [
                    xxhash.xxh3_64_digest(data[start:stop])
                    for _, start, _, stop in suffixes
                ]
                yield pa.record_batch(
                    {"key": [key for key, *_ in suffixes], "context": context_hashes}
                )

    return texts.mapInArrow(extract_keys, "key binary, context binary")


def _exchange_widths(plan: SortPlan, fan_out: int) -> list[int]:
    """Return the number of buckets per run part for each shuffle stage. The last is always 1."""
    num_buckets = (len(plan.splitters) + 1) * plan.lanes
    num_stages = max(ceil(log(num_buckets, fan_out)), 1)
    return [
        ceil(num_buckets ** (1 / num_stages)) ** remaining
        for remaining in reversed(range(num_stages))
    ]


def _sorted_parts(texts: DataFrame, plan: SortPlan, fan_out: int) -> DataFrame:
    """Build sorted runs and split them into parts keyed by their final bucket."""
    first_width, *remaining_widths = _exchange_widths(plan, fan_out)

    def build_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, _RUN_BYTES):
            yield from (
                suffix_runs.cut(run, first_width)
                for run in suffix_runs.build_sorted_runs(chunk, plan)
            )

    def deduplicate_and_split(width: int, run: Run) -> pa.Table:
        return pa.table(suffix_runs.cut(suffix_runs.deduplicate_suffixes(run), width))

    # Sort the input so that a retried task produces identical runs.
    parts = texts.sortWithinPartitions("digest", "doc").mapInArrow(
        build_parts, PARTS_SCHEMA
    )
    for width in remaining_widths:
        parts = _merge_buckets(
            parts, partial(deduplicate_and_split, width), PARTS_SCHEMA
        )
    return parts


def _merge_buckets(
    parts: DataFrame, process_run: Callable[[Run], pa.Table], schema: str
) -> DataFrame:
    def merge_bucket(bucket_parts: pa.Table) -> pa.Table:
        return process_run(suffix_runs.merge(bucket_parts))

    # Buckets are evenly sized, so round-robin assignment balances tasks better than hashing.
    partitioned = parts.repartitionById(get_shuffle_partitions(parts), "bucket")
    return partitioned.groupBy("bucket").applyInArrow(merge_bucket, schema)


def _repeated_spans(parts: DataFrame, plan: SortPlan) -> DataFrame:
    def find_spans(run: Run) -> pa.Table:
        return pa.Table.from_struct_array(suffix_runs.repeated_spans(run, plan))

    return _merge_buckets(
        parts, find_spans, "doc long, digest long, start int, stop int"
    )


def _spans_by_text(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted array per text."""
    doc_window = Window.partitionBy("doc", "digest").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_start = F.when(
        F.col("start") > F.coalesce(prev_max_stop, F.lit(-1)), F.col("start")
    )
    return (
        spans.withColumn("opening", merged_start)
        .withColumn("start", F.max("opening").over(doc_window))
        .groupBy("doc", "digest", "start")
        .agg(F.max("stop").alias("stop"))
        .groupBy("doc", "digest")
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    )


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    def remove_from_text(text: bytes, starts: list[int], stops: list[int]) -> bytes:
        segments = (
            text[begin:end] for begin, end in zip([0, *stops], [*starts, len(text)])
        )
        if whole_characters:
            segments = (
                segment.decode(errors="ignore").encode() for segment in segments
            )
        return b"".join(segments)

    def remove_from_batch(
        texts: pa.Array, starts: pa.Array, stops: pa.Array
    ) -> pa.Array:
        rows = zip(texts, starts.to_pylist(), stops.to_pylist())
        trimmed = [
            remove_from_text(text.as_py(), *bounds) if text.is_valid else None
            for text, *bounds in rows
        ]
        return pa.array(trimmed, pa.binary())

    return F.arrow_udf(remove_from_batch, "binary")(text, spans["start"], spans["stop"])
