from __future__ import annotations

import itertools
import os
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, values
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tillbook.llm import repeats, sorted_runs, suffix_runs
from tillbook.llm.repeats import BucketingConfig, remove_repeats, repeat_report
from tillbook.llm.suffixes import SortPlan


def brute_force(rows, window: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        t[n : n + window] for _, t in texts for n in range(len(t) - window + 1)
    )
    report = []
    for doc_id, text in texts:
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if window_counts[text[start : start + window]] > 1:
                repeat_mask[start : start + window] = b"\1" * window
        boundaries = [
            n
            for n, (a, b) in enumerate(itertools.pairwise([0, *repeat_mask, 0]))
            if a != b
        ]
        deduplicated = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        report.append(
            (
                doc_id,
                len(text),
                list(zip(boundaries[::2], boundaries[1::2])),
                deduplicated,
            )
        )
    return report


def as_run(strings):
    lcp_lengths = sorted_runs.common_prefix_lengths(strings).tolist()
    encoded = sorted_runs.front_code(strings, lcp_lengths)
    return sorted_runs.front_decode(encoded, lcp_lengths, map(len, strings), strings)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=6).map(str.encode)).map(sorted), max_size=9
    )
)
def test_merging_front_coded_runs_yields_sorted_strings_with_lcp_lengths(runs):
    sorted_strings = sorted(itertools.chain(*runs))
    lcp_lengths = [
        len(os.path.commonprefix(pair))
        for pair in itertools.pairwise([b"", *sorted_strings])
    ]
    assert list(sorted_runs.merge(list(map(as_run, runs)))) == list(
        zip(sorted_strings, lcp_lengths, sorted_strings)
    )


def test_merge_does_not_recompare_known_prefixes():
    accessed_indices = []

    class TrackedBytes(bytes):
        def __getitem__(self, index):
            accessed_indices.append(index)
            return super().__getitem__(index)

    runs = [
        [b"p" * 500 + b"%03d" % n for n in range(start, 400, 4)] for start in range(4)
    ]
    tracked_runs = [
        ((TrackedBytes(string), lcp, None) for string, lcp, _ in as_run(run))
        for run in runs
    ]
    assert len(list(sorted_runs.merge(tracked_runs))) == 400
    assert accessed_indices.count(0) == 2 * (len(runs) - 1)


def test_repeat_report_matches_brute_force(spark):
    cross_doc_passage = prose(1, 200)
    within_doc_passage = prose(2, 60)
    texts = [
        prose(3, 40),
        f"<{cross_doc_passage[:199]}>",
        f"[{cross_doc_passage[300:500]}]",
        f"({cross_doc_passage[600:801]}){cross_doc_passage[900:1100]}{cross_doc_passage[1200:1400]}",
        f"{prose(4, 30_000)} {cross_doc_passage}",
        f"{within_doc_passage} - {within_doc_passage}",
        "z" * 201,
        "y" * 200,
        "ab" * 70_000,
        "é" * 150 + "à",
        *(text := prose(5, 30))[:200].partition(" ")[::2],
        f"!{text}",
    ]
    rows = make_edge_case_rows(texts)
    assert_same_rows(repeat_report(documents(spark, rows)), brute_force(rows, 200))


@pytest.mark.parametrize("window, fan_out", [(1, 99), (13, 5), (70, 3), (70, 999)])
def test_repeat_report_handles_many_runs_buckets_and_skewed_keys(
    spark, monkeypatch, window, fan_out
):
    monkeypatch.setattr(suffix_runs, "RUN_SUFFIXES", 50)
    monkeypatch.setattr(repeats, "_MOST_RANGES", 4)
    rng = random.Random(window)
    source = "".join(rng.choices("ab", k=300))
    spans = [sorted(rng.sample(range(300), 2)) for _ in range(60)]
    noise = ["".join(rng.choices("abc", k=40)) for _ in spans]
    rows = list(
        enumerate(f"{n[:20]}{source[a:b]}{n[20:]}" for n, (a, b) in zip(noise, spans))
    )
    report_df = repeat_report(
        documents(spark, rows), window, BucketingConfig(20, 1.0, fan_out)
    )
    assert_same_rows(report_df, brute_force(rows, window))


def test_passage_in_every_document_does_not_skew_buckets(spark, monkeypatch):
    bucket_sizes = []
    original_repeated_spans = repeats._repeated_spans

    def spy_repeated_spans(runs_df, plan):
        bucket_sizes.extend(
            row[1] for row in runs_df.groupBy("bucket").sum("suffixes").collect()
        )
        return original_repeated_spans(runs_df, plan)

    monkeypatch.setattr(repeats, "_repeated_spans", spy_repeated_spans)
    rows = [
        (n, f"{prose(n, 8)} {prose(0, 32)} {prose(n + 5000, 8)}")
        for n in range(1, 1500)
    ]
    report_df = repeat_report(
        documents(spark, rows), balance=BucketingConfig(300, sample_fraction=1.0)
    )
    assert_same_rows(report_df, brute_force(rows, 200))
    assert max(bucket_sizes) < 750


def test_remove_repeats_preserves_utf8_boundaries_and_all_columns(spark):
    passage = prose(1, 40)
    rows = [
        (1, f"one {passage}é!"),
        (2, f"two:{passage}à?"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs_df = documents(spark, [*rows, (None, "alone")]).withColumn("size", F.lit(-1))
    expected = [(None, "alone"), (1, "one !"), (2, "two:?"), (4, None), (5, "")]
    result_df = remove_repeats(docs_df, length_column="size")
    assert values(result_df.drop("size")) == values(documents(spark, expected))
    assert [size for _, size in values(result_df, "doc_id", "size")] == [
        -1,
        5,
        5,
        -1,
        -1,
    ]


def test_empty_input_produces_no_repeats(spark):
    assert repeat_report(documents(spark, [])).count() == 0


def test_runs_are_shuffled_once(spark):
    merged_df = repeats._repeated_spans(
        spark.createDataFrame([], suffix_runs.PARTS_SCHEMA), SortPlan(200)
    )
    assert (
        merged_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
