"""Item-to-item product recommendations for known customers, based on basket co-occurrence."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.learning.shortlists import SHORTLIST_SCHEMA, shortlist
from tillbook.operators.graphs import symmetrize_edges
from tillbook.operators.relational import (
    batch_number,
    is_first_in_partition,
    lookup,
    repartition_across_cores,
)
from tillbook.operators.running import add_running_aggs_by_order, running_sum
from tillbook.operators.sales.baskets import count_distinct_baskets, find_frequent_pairs
from tillbook.operators.sales.cleaning import BILL_KEY, filter_known_customer_sales
from tillbook.workspace import materialize, working_space

# Added to each product's buyer count to down-weight the co-occurrences of rare products.
_SHRINKAGE = 20
# Approximate number of model links broadcast at a time.
LINKS_PER_BLOCK = 1 << 21


def _compute_cooccurrence_weights(history: DataFrame, products: DataFrame) -> DataFrame:
    """Return the links from each product to its neighbours, weighted by co-occurrence frequency.

    Weights are squared, so that one strong association outweighs many chance co-occurrences.
    """
    pairs = find_frequent_pairs(count_distinct_baskets(history), min_baskets=2).toDF(
        "one", "other", "baskets"
    )
    edges = symmetrize_edges(pairs).withColumnRenamed("node", "productcode")
    weight = (F.col("baskets") / (F.col("buyers") + _SHRINKAGE)) ** 2
    enriched_edges = lookup(edges, products, ["productcode"])
    return enriched_edges.select("popularity", "neighbour", weight.alias("weight"))


def recommend(
    lines: DataFrame, top_k: int = 5, block_links: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Recommend the ``top_k`` products that each known customer has not yet purchased.

    An item-to-item model scores the neighbours of the customer's purchases. Best sellers fill any
    remaining slots, so a customer gets fewer than ``top_k`` only if no other product was ever sold.
    The model is broadcast one block of candidate products at a time. No links are pruned, but each
    task scores only a small batch of customers at once and emits only their top candidates.
    """
    required_columns = [
        *BILL_KEY,
        "billseries",
        "amount",
        "customercode",
        "productcode",
    ]
    history = (
        filter_known_customer_sales(lines)
        .dropna(subset="productcode")
        .select(*required_columns)
    )
    with working_space(lines.sparkSession, "recommendations") as persist_result:
        purchases = materialize(
            history.select("customercode", "productcode").distinct(), "owned"
        )
        products = add_running_aggs_by_order(
            purchases.groupBy("productcode").agg(F.count("*").alias("buyers")),
            [],
            [F.desc("buyers"), "productcode"],
            {"popularity": running_sum(F.lit(1))},
        )
        products = products.withColumn("popularity", F.col("popularity").cast("int"))
        products = materialize(products, "popularity")

        customers = lookup(purchases, products, ["productcode"]).groupBy("customercode")
        customers = customers.agg(
            F.sort_array(F.collect_list("popularity")).alias("owned")
        )
        customers = materialize(
            repartition_across_cores(customers, "customercode"), "customers"
        )
        links = materialize(_compute_cooccurrence_weights(history, products), "links")
        num_blocks = links.count() // block_links + 1
        model = _build_neighbour_model(links, products).withColumn(
            "block", batch_number("productcode", num_blocks)
        )
        shortlists = (
            materialize(
                _shortlist_block_candidates(customers, model, block_id, top_k),
                "shortlist",
            )
            for block_id in range(num_blocks)
        )
        top_products = _select_top_recommendations(
            customers, reduce(DataFrame.union, shortlists), top_k
        )
        recommendations = lookup(top_products, products, ["popularity"], "inner")
        return persist_result(
            recommendations.select("customercode", "pick_rank", "productcode")
        )


def _build_neighbour_model(links: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per candidate product, with its weighted neighbours in ``companions``."""
    neighbours = F.collect_list(F.struct("popularity", "weight")).alias("companions")
    adjacency_lists = links.groupBy(F.col("neighbour").alias("productcode")).agg(
        neighbours
    )
    return lookup(adjacency_lists, products.drop("buyers"), ["productcode"])


def _shortlist_block_candidates(
    customers: DataFrame, model: DataFrame, block_id: int, top_k: int
) -> DataFrame:
    """Return each customer's top candidates from one block of the model.

    The block is joined to a sentinel row inserted before each partition's first customer, so each
    task receives it only once.
    """
    join_keys = F.when(F.col("is_first"), F.lit([block_id, None])).otherwise(
        F.lit([None])
    )
    rows = customers.withColumn("is_first", is_first_in_partition())
    rows = rows.withColumn("block", F.explode(join_keys)).select(
        "block",
        *(
            F.when(F.isnull("block"), F.col(name)).alias(name)
            for name in customers.columns
        ),
    )
    rows = rows.join(
        F.broadcast(model.where(F.col("block") == block_id)), "block", "left"
    )
    return rows.mapInArrow(
        lambda batches: shortlist(batches, top_k), from_arrow_schema(SHORTLIST_SCHEMA)
    )


def _select_top_recommendations(
    customers: DataFrame, shortlists: DataFrame, top_k: int
) -> DataFrame:
    """Select each customer's ``top_k`` products by score, falling back to unpurchased best sellers."""
    sort_key = F.struct(-F.col("score"), "precedence", "productcode", "popularity")
    sorted_candidates = F.sort_array(F.collect_list(sort_key))["popularity"]
    scored = shortlists.groupBy("customercode").agg(
        F.slice(sorted_candidates, 1, top_k).alias("scored")
    )
    best_sellers = F.array_except(
        F.sequence(F.lit(1), F.size("owned") + top_k), "owned"
    )
    ranked = F.array_distinct(F.concat(F.coalesce("scored", F.array()), best_sellers))
    return (
        customers.join(scored, "customercode", "left")
        .select(
            "customercode",
            F.posexplode(F.slice(ranked, 1, top_k)).alias("at", "popularity"),
        )
        .withColumn("pick_rank", F.col("at") + 1)
    )
