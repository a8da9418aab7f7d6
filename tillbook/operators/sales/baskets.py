"""Market basket analysis: finds products that are bought together.

A basket is the sorted set of products on one bill, so its size is bounded by the catalogue rather
than the line count. Identical baskets are deduplicated, with their count in ``copies``.

Itemsets are counted by prefix growth. Each *prefix* row holds an itemset from a basket (``members``)
and the products that follow it (``tail``). Only frequent prefixes are extended, and only with
products that were frequent with the same prefix, so a large basket is never expanded into all of
its subsets. Counts are aggregated map-side before the shuffle.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import null_to_zero, total
from tillbook.operators.graphs import weighted_pagerank
from tillbook.operators.relational import (
    parse_or_drop,
    lookup,
    repartition_across_cores,
)
from tillbook.operators.sales.cleaning import BILL_KEY, sale_lines
from tillbook.workspace import materialize

# Prefixes of baskets with more products than this are repartitioned across all cores.
LARGE_BASKET_THRESHOLD = 64


def count_distinct_baskets(lines: DataFrame) -> DataFrame:
    """Return each distinct basket as ``products``, with the number of bills that match it exactly."""
    has_keys = F.col("billnumber").isNotNull() & F.col("productcode").isNotNull()
    bills = sale_lines(lines).filter(has_keys).groupBy(*BILL_KEY)
    baskets = bills.agg(F.sort_array(F.collect_set("productcode")).alias("products"))
    return materialize(
        baskets.groupBy("products").agg(F.count("*").alias("copies")), "baskets"
    )


def _compute_support(baskets: DataFrame) -> DataFrame:
    products = baskets.select(F.explode("products").alias("productcode"), "copies")
    return products.groupBy("productcode").agg(total("copies").alias("support"))


def _extend_prefixes(prefixes: DataFrame) -> DataFrame:
    """Extend each prefix by each tail product but the last; the products after it form the new tail."""
    extendable = prefixes.filter(F.size("tail") > 1)
    all_but_last = F.slice("tail", 1, F.size("tail") - 1)
    return extendable.select(
        "*", F.posexplode(all_but_last).alias("place", "product")
    ).select(
        F.array_append("members", F.col("product")).alias("members"),
        F.slice("tail", F.col("place") + 2, F.size("tail")).alias("tail"),
        "copies",
    )


def _build_initial_prefixes(baskets: DataFrame) -> DataFrame:
    roots = baskets.select(
        F.array().cast("array<long>").alias("members"),
        F.col("products").alias("tail"),
        "copies",
    )
    is_large = F.size("tail") > LARGE_BASKET_THRESHOLD
    return _extend_prefixes(roots.filter(~is_large)).union(
        repartition_across_cores(_extend_prefixes(roots.filter(is_large)))
    )


def _count_itemsets(prefixes: DataFrame, size: int) -> DataFrame:
    """Count baskets per itemset of ``size`` products, with items in columns ``p0``, ``p1``, etc."""
    members = [F.col("members")[i].alias(f"p{i}") for i in range(size - 1)]
    itemsets = prefixes.select(*members, "copies", "tail").select(
        "*", F.explode("tail").alias(f"p{size - 1}")
    )
    return itemsets.groupBy(*_places(size)).agg(total("copies").alias("baskets"))


def _places(size: int) -> list[str]:
    return [f"p{i}" for i in range(size)]


def _filter_products(products_col: str, allowed_col: str) -> Column:
    return F.filter(
        products_col, lambda product: F.array_contains(allowed_col, product)
    )


def _explode_baskets(baskets: DataFrame) -> DataFrame:
    with_ids = baskets.withColumn("basket", F.xxhash64("products"))
    return with_ids.select(
        "basket", "copies", F.explode("products").alias("productcode")
    )


def _regroup_baskets(basket_items: DataFrame, item_col: str) -> DataFrame:
    """Rebuild distinct baskets from exploded rows, using ``item_col`` as the item."""
    products = F.sort_array(F.collect_set(item_col)).alias("products")
    baskets = basket_items.groupBy("basket", "copies").agg(products)
    return materialize(
        baskets.groupBy("products").agg(total("copies").alias("copies")), "baskets"
    )


def count_bundle_pairs(baskets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each product's ``bundle`` and the basket count for each bundle pair ``p0 <= p1``.

    Products that occur in exactly the same baskets form a bundle and are paired as a single item.
    """
    basket_items = _explode_baskets(baskets)
    bundles = basket_items.groupBy("productcode").agg(
        F.bit_xor("basket").alias("bundle"), total("copies").alias("baskets")
    )
    bundles = materialize(bundles, "bundles")
    bundled = _regroup_baskets(lookup(basket_items, bundles, ["productcode"]), "bundle")
    self_pairs = (
        bundles.select("bundle", "baskets")
        .distinct()
        .select("bundle", "bundle", "baskets")
    )
    pairs = _count_itemsets(_build_initial_prefixes(bundled), 2).union(self_pairs)
    return bundles.drop("baskets"), materialize(pairs, "bundle-pairs")


def find_frequent_pairs(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Return the pairs ``p0 < p1`` found in at least ``min_baskets`` baskets, with exact counts.

    Large baskets, typically bulk orders, are counted by :func:`count_bundle_pairs`. Only frequent
    bundle pairs are expanded into product pairs; the rest only add to pairs from small baskets.
    """
    is_large = F.size("products") > LARGE_BASKET_THRESHOLD
    bundles, bundle_pairs = count_bundle_pairs(baskets.filter(is_large))
    bundle_pairs = bundle_pairs.toDF("b0", "b1", "in_bulk")
    left = bundles.toDF("p0", "b0")
    right = bundles.toDF("p1", "b1")

    def sort_pair(low: str, high: str) -> dict[str, Column]:
        return {low: F.least(low, high), high: F.greatest(low, high)}

    frequent = repartition_across_cores(
        bundle_pairs.filter(F.col("in_bulk") >= min_baskets).join(left, "b0")
    )
    expanded = frequent.join(right, "b1").filter("b0 != b1 OR p0 < p1")
    pairs = (
        _count_itemsets(_build_initial_prefixes(baskets.filter(~is_large)), 2)
        .union(expanded.withColumns(sort_pair("p0", "p1")).select("p0", "p1", F.lit(0)))
        .groupBy("p0", "p1")
        .agg(total("baskets").alias("baskets"))
    )
    with_bundles = lookup(lookup(pairs, left, ["p0"]), right, ["p1"]).fillna(
        0, ["b0", "b1"]
    )
    counts = lookup(
        with_bundles.withColumns(sort_pair("b0", "b1")), bundle_pairs, ["b0", "b1"]
    )
    counts = counts.select(
        "p0", "p1", (F.col("baskets") + null_to_zero("in_bulk")).alias("baskets")
    )
    return counts.filter(F.col("baskets") >= min_baskets)


def find_frequent_itemsets(
    lines: DataFrame,
    min_baskets: int = 3,
    min_support: float = 0.0005,
    max_size: int = 4,
) -> DataFrame:
    """Return all frequent itemsets of two to ``max_size`` products, with their lift."""
    baskets = count_distinct_baskets(lines)
    n_baskets = baskets.agg(total("copies")).first()[0]
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * n_baskets))
    item_support = materialize(
        _compute_support(baskets).filter(F.col("support") >= min_count),
        "frequent-products",
    )

    frequent_items = lookup(
        _explode_baskets(baskets), item_support, ["productcode"], "left_semi"
    )
    pruned_baskets = _regroup_baskets(frequent_items, "productcode")
    levels = [
        materialize(find_frequent_pairs(pruned_baskets, min_count), "frequent-sets")
    ]
    prefixes = _build_initial_prefixes(pruned_baskets)
    for size in range(3, max_size + 1):
        *prefix_cols, last_col = _places(size - 1)
        extensions = levels[-1].groupBy(F.array(*prefix_cols).alias("members"))
        extensions = extensions.agg(F.collect_list(last_col).alias("allowed"))
        candidates = lookup(
            prefixes.filter(F.size("tail") > 1), extensions, ["members"], "inner"
        )
        prefixes = _extend_prefixes(
            parse_or_drop(candidates, tail=_filter_products("tail", "allowed"))
        )
        frequent = _count_itemsets(prefixes, size).filter(F.col("baskets") >= min_count)
        levels.append(materialize(frequent, "frequent-sets"))

    itemsets_by_size = (
        level.select(F.array(*_places(size)).alias("members"), "baskets")
        for size, level in enumerate(levels, start=2)
    )
    return _with_lift(
        reduce(DataFrame.union, itemsets_by_size), item_support, n_baskets
    )


def _with_lift(
    itemsets: DataFrame, item_support: DataFrame, n_baskets: int
) -> DataFrame:
    members = lookup(
        itemsets.withColumn("productcode", F.explode("members")),
        item_support,
        ["productcode"],
    )
    expected_count = F.product(F.col("support") / n_baskets) * n_baskets
    return (
        members.groupBy("members", "baskets")
        .agg(expected_count.alias("by_chance"))
        .select(
            F.array_join(F.col("members").cast("array<string>"), ",").alias("products"),
            F.size("members").alias("set_size"),
            "baskets",
            (F.col("baskets") / F.col("by_chance")).alias("lift"),
        )
    )


def compute_affinity_rank(
    lines: DataFrame, min_baskets: int = 2, iterations: int = 20
) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph using weighted PageRank."""
    edges = find_frequent_pairs(count_distinct_baskets(lines), min_baskets).toDF(
        "one", "other", "weight"
    )
    return weighted_pagerank(edges, iterations).withColumnRenamed("node", "productcode")
