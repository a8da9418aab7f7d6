"""Tests for the generic operators against plain Python reference implementations."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, edit_distance, run_reference_sql, values
from tillbook.operators import relational, running
from tillbook.operators.graphs import connected_components, weighted_pagerank
from tillbook.operators.sales.baskets import count_bundle_pairs, find_frequent_pairs
from tillbook.operators.spelling import generate_candidate_pairs, find_fuzzy_matches
from tillbook.operators.till_dates import parse_and_filter_dates
from tillbook.plans.inputs import Tables

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": 0}


@pytest.fixture(scope="module")
def readings():
    rng = random.Random(0)
    return [
        (rng.choice("aaab"), position, rng.choice([None, None, 1, 2, 9]))
        for position in rng.sample(range(-50, 400), 200)
    ]


@pytest.mark.parametrize("block_rows", [1, 7, 10_000])
def test_running_aggregates_do_not_depend_on_block_size(spark, readings, block_rows):
    df = spark.createDataFrame(readings, "key string, position long, value long")
    aggs = {"sum": running.running_sum("value"), "min": running.running_min("value")}
    result_df = running.add_running_aggs_by_position(
        df, ["key"], "position", aggs, block_rows=block_rows
    )
    filled_df = running.forward_fill(df, ["key"], "position", "value", block_rows)

    def get_window_values(key, position):
        return [
            v
            for k, p, v in sorted(readings)
            if k == key and p <= position and v is not None
        ]

    windows = [(row, get_window_values(*row[:2])) for row in readings]
    assert_same_rows(
        result_df,
        [(*row, sum(window), min(window, default=None)) for row, window in windows],
    )
    assert_same_rows(
        filled_df,
        [(*row[:2], window[-1] if window else None) for row, window in windows],
    )


def test_running_aggs_by_order_counts_preceding_rows(spark, readings):
    non_null_rows = [row for row in readings if row[2]]
    df = spark.createDataFrame(non_null_rows, "key string, position long, value long")
    aggs = {"ahead": running.running_sum(F.lit(1))}
    order = [F.desc("value"), "position"]
    result_df = running.add_running_aggs_by_order(
        df, ["key"], order, aggs, include_current=False
    )
    expected = [
        (
            key,
            position,
            value,
            sum(k == key and (-v, p) < (-value, position) for k, p, v in non_null_rows),
        )
        for key, position, value in non_null_rows
    ]
    assert_same_rows(result_df, expected)


def test_first_and_last_per_key_preserve_nulls(spark):
    rows = [("k", 2, "b"), ("k", 1, None), ("k", 3, "a")]
    df = spark.createDataFrame(rows, ["key", "n", "text"])
    assert values(relational.first_per_key(df, ["key"], ["n"])) == [("k", 1, None)]
    assert values(relational.last_per_key(df, ["key"], ["n"])) == [("k", 3, "a")]


def test_flag_members_ignores_duplicate_and_null_members(spark):
    facts_df = spark.createDataFrame([1, 2, None], "long")
    members_df = spark.createDataFrame([1, 1, None], "long")
    flagged_df = relational.flag_members(facts_df, members_df, ["value"], "listed")
    assert values(flagged_df) == [(None, False), (1, True), (2, False)]


def test_parse_and_filter_dates_drops_invalid_dates(spark, odd_data):
    raw_df = Tables(spark, odd_data)["sales_detail"].select(
        "source_file", "row_pos", "billdate"
    )
    valid_dates_query = (
        "SELECT source_file, row_pos, billdate FROM result WHERE billdate IS NOT NULL"
    )
    parsed_df = parse_and_filter_dates(raw_df, "billdate")
    assert_same_rows(
        parsed_df, run_reference_sql(odd_data, "typed_lines", valid_dates_query)
    )


def test_as_of_join_matches_latest_version_on_or_before_event(spark):
    def make_row(key, day, *rest):
        return key, date(2023, 5, day), *rest

    versions_df = spark.createDataFrame(
        [make_row("k", 2, "old"), make_row("k", 5, "new")], ["key", "day", "name"]
    )
    events = [
        make_row("k", 1),
        make_row("k", 2),
        make_row("k", 4),
        make_row("k", 4),
        make_row("k", 5),
        make_row(None, 9),
        make_row("x", 9),
    ]
    joined_df = relational.as_of_join(
        spark.createDataFrame(events, ["key", "day"]), versions_df, ["key"], "day"
    )
    expected_names = [None, "old", "old", "old", "new", None, None]
    assert_same_rows(
        joined_df, [(*event, name) for event, name in zip(events, expected_names)]
    )


def test_connected_components_converges_on_long_shuffled_chain(spark):
    chain = random.Random(0).sample(range(100, 400), 300)
    edges = [
        *itertools.pairwise(chain),
        *((9, leaf) for leaf in range(5, 20)),
        (50, 50),
    ]
    components_df = connected_components(spark.createDataFrame(edges, ["one", "other"]))
    expected = [(node, 5) for node in range(6, 20)] + [
        (node, 100) for node in range(101, 400)
    ]
    assert values(components_df) == expected


def test_pagerank_without_broadcasts(spark, configure):
    configure(NO_BROADCAST)
    edges_df = spark.createDataFrame(
        [("a", "b", 3), ("a", "c", 1)], ["one", "other", "weight"]
    )
    hub_rank = 0.05 + 0.85 * 2 / 3
    expected = [
        ("a", 2, 0.05 + 0.85 * (1 - hub_rank)),
        ("b", 1, 0.05 + 0.85 * hub_rank * 0.75),
        ("c", 1, 0.05 + 0.85 * hub_rank * 0.25),
    ]
    assert_same_rows(weighted_pagerank(edges_df, iterations=2), expected)


def test_finds_all_fuzzy_matches_at_any_string_length(spark):
    rng, alphabet = random.Random(0), "abé😀"

    def apply_random_edits(word):
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(word) + 1)
            word = (
                word[:index]
                + rng.choice(["", *alphabet])
                + word[index + rng.randrange(2) :]
            )
        return word

    targets = {
        "".join(rng.choices(alphabet, k=length)) for length in [*range(30), 47, 90] * 2
    }
    queries = {apply_random_edits(word) for word in sorted(targets) for _ in range(6)}
    matches_df = find_fuzzy_matches(
        spark.createDataFrame([(1, word) for word in queries], ["key", "text"]),
        spark.createDataFrame(
            [(key, word) for word in targets for key in (1, 2)], ["key", "match"]
        ),
        ["key"],
    )
    candidates = ((a, b) for a in queries for b in targets if abs(len(a) - len(b)) <= 2)
    assert_same_rows(
        matches_df,
        [(1, a, b, d) for a, b in candidates if (d := edit_distance(a, b)) <= 2],
    )


def test_common_prefix_does_not_cause_all_pairs_comparison(spark):
    rng = random.Random(0)
    prefix = "sunrise medical and general stores, ring road no "
    queries, targets = (
        [f"{code:06d}" for code in rng.sample(range(10**6), 400)] for _ in range(2)
    )
    queries += [code[1:] for code in targets[:5]] + [f"{code}x" for code in targets[:5]]
    input_dfs = [
        spark.createDataFrame([(1, prefix + code) for code in codes], ["key", column])
        for codes, column in ((queries, "text"), (targets, "match"))
    ]
    pairs = itertools.product(queries, targets)
    expected = [
        (1, prefix + a, prefix + b, d)
        for a, b in pairs
        if (d := edit_distance(a, b)) <= 2
    ]
    assert_same_rows(find_fuzzy_matches(*input_dfs, ["key"]), expected)
    assert (
        generate_candidate_pairs(*input_dfs, ["key"]).distinct().count()
        < 12 * len(expected)
        < 400 * 400 / 40
    )


def test_disjoint_bulk_orders_are_not_exploded_into_product_pairs(spark):
    orders = [(list(range(start, start + 3000)), 1) for start in (0, 3000, 6000)]
    _, pairs_df = count_bundle_pairs(
        spark.createDataFrame(orders, ["products", "copies"])
    )
    assert values(pairs_df.selectExpr("p0 = p1", "baskets")) == [(True, 1)] * 3


def test_frequent_pairs_match_brute_force_with_overlapping_bulk_orders(spark):
    rng = random.Random(0)
    sizes = [2, 5, 9] * 40 + [90] * 4
    baskets = Counter(tuple(sorted(rng.sample(range(300), size))) for size in sizes)
    baskets[tuple(range(280, 350))] = 2
    counts = Counter(
        pair
        for basket in baskets.elements()
        for pair in itertools.combinations(basket, 2)
    )
    rows = [(list(products), copies) for products, copies in baskets.items()]
    pairs_df = find_frequent_pairs(
        spark.createDataFrame(rows, ["products", "copies"]), min_baskets=2
    )
    assert_same_rows(
        pairs_df, [(*pair, count) for pair, count in counts.items() if count >= 2]
    )
