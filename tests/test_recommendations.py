"""Tests for scoring customers against the item-to-item recommendation model."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from tests import test_scale
from tests.helpers import make_df, make_bill_line, values
from tillbook.learning.recommendations import recommend
from tillbook.learning.shortlists import MAX_DENSE_CELLS, shortlist
from tillbook.operators.sales.cleaning import clean_lines

written_plans = test_scale.written_plans


def reference_recommendations(
    purchased, weights: dict, popularity_rank: dict, top_k: int
) -> list[int]:
    scores = Counter()
    for (source, product), weight in weights.items():
        if source in purchased and product not in purchased:
            scores[product] += weight

    def sort_key(product: int) -> tuple:
        capped_rank = min(popularity_rank[product], len(purchased) + top_k + 1)
        return -np.float32(scores[product]), capped_rank, product

    return sorted(scores, key=sort_key)[:top_k]


@pytest.mark.parametrize("dense_cells", [0, MAX_DENSE_CELLS])
@pytest.mark.parametrize("links", [1, 40, 900])
def test_shortlists_match_brute_force_with_tied_scores(dense_cells, links):
    rng = random.Random(links)
    product_codes = rng.sample(range(1000), 40)
    popularity_rank = {code: rank for rank, code in enumerate(product_codes, 1)}
    pairs = rng.sample(list(permutations(product_codes, 2)), links)
    weights = {pair: rng.randint(1, 2) / 4 for pair in pairs}
    neighbors_by_product = defaultdict(list)
    for (source, product), weight in weights.items():
        neighbors_by_product[product].append(
            {"popularity": popularity_rank[source], "weight": weight}
        )
    purchases = {
        customer: rng.sample(product_codes, rng.randint(1, 6))
        for customer in range(300)
    }
    rows = [
        *(
            {
                "productcode": code,
                "popularity": popularity_rank[code],
                "companions": neighbors,
            }
            for code, neighbors in neighbors_by_product.items()
        ),
        *(
            {"customercode": c, "owned": [popularity_rank[p] for p in purchased]}
            for c, purchased in purchases.items()
        ),
    ]
    batches = pa.Table.from_struct_array(pa.array(rows)).to_batches(max_chunksize=17)
    actual = {customer: [] for customer in purchases}
    for row in pa.Table.from_batches(shortlist(batches, 3, dense_cells)).to_pylist():
        actual[row["customercode"]].append(row["productcode"])
    assert actual == {
        c: reference_recommendations(purchased, weights, popularity_rank, 3)
        for c, purchased in purchases.items()
    }


def test_scores_all_item_pairs_without_a_row_per_customer_and_product(
    spark, written_plans
):
    rng = random.Random(1)
    bills = [(2 + n % 60, rng.sample(range(25), rng.randint(1, 4))) for n in range(90)]
    bills += [(99, [product]) for product in range(23)]
    rows = [
        make_bill_line(
            billnumber=str(bill_number), customercode=customer, productcode=product
        )
        for bill_number, (customer, products) in enumerate(bills)
        for product in products
    ]
    purchases = defaultdict(set)
    for customer, products in bills:
        purchases[customer].update(products)
    buyer_counts = Counter(
        product for purchased in purchases.values() for product in purchased
    )
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    popularity_rank = {product: rank for rank, product in enumerate(ranked_products, 1)}
    cooccurrences = Counter(
        pair for _, products in bills for pair in permutations(products, 2)
    )
    weights = {
        pair: (n / (buyer_counts[pair[0]] + 20)) ** 2
        for pair, n in cooccurrences.items()
        if n > 1
    }

    def get_top_products(purchased: set) -> list[int]:
        scored = reference_recommendations(purchased, weights, popularity_rank, 5)
        return [
            *scored,
            *(p for p in ranked_products if p not in purchased and p not in scored),
        ][:5]

    expected = [
        (c, *rec)
        for c in sorted(purchases)
        for rec in enumerate(get_top_products(purchases[c]), 1)
    ]
    assert (
        values(recommend(clean_lines(make_df(spark, "sales_detail", rows)))) == expected
    )
    assert not any("sum(weight" in plan for plan in written_plans)
