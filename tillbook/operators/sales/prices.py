"""Finding mistyped amounts by comparing each sale with its product's usual price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.relational import pick
from tillbook.operators.sales.cleaning import clean_lines, sale_lines
from tillbook.schemas import POSITION_COLUMNS
from tillbook.workspace import materialize

_PEER_GROUP_KEY = ["productcode", "month"]


def compute_unit_prices(raw: DataFrame) -> DataFrame:
    """Sale lines of some quantity of a product, with their ``unit_price`` to the cent."""
    sold = sale_lines(raw).filter(
        F.col("productcode").isNotNull() & (F.col("quantity") > 0)
    )
    lines = clean_lines(sold.withColumn("exact_quantity", F.col("quantity")))
    price = F.round(F.try_divide("amount", "exact_quantity"), 2).cast("decimal(20,2)")
    return lines.withColumns({"quantity": F.col("exact_quantity"), "unit_price": price})


def find_outlier_prices(priced: DataFrame, factor: int, least_peers: int) -> DataFrame:
    """The prices that lie more than ``factor`` times above or below their month's lower median.

    The median is exact. It is read off the counts of the distinct prices, so a product that is on
    a third of all lines brings only those to one task.
    """
    peers = Window.partitionBy(*_PEER_GROUP_KEY)
    price = F.col("unit_price")
    usual = F.col("usual_price")
    past_middle = 2 * F.col("so_far") >= F.col("n_peers")
    direction = F.when(price > factor * usual, "high").when(
        usual > factor * price, "low"
    )
    return (
        priced.groupBy(*_PEER_GROUP_KEY, price)
        .count()
        .withColumn("so_far", F.sum("count").over(peers.orderBy(price)))
        .withColumn("n_peers", F.sum("count").over(peers))
        .withColumn("usual_price", F.min(F.when(past_middle, price)).over(peers))
        .filter((F.col("n_peers") >= least_peers) & direction.isNotNull())
        .select(*_PEER_GROUP_KEY, price, usual, "n_peers", direction.alias("direction"))
    )


def find_price_outlier_lines(
    raw: DataFrame, factor: int = 3, least_peers: int = 3
) -> DataFrame:
    """The sale lines at :func:`unusual_prices`. They are few, so the others are not shuffled."""
    priced = compute_unit_prices(raw)
    unusual = materialize(
        find_outlier_prices(priced, factor, least_peers), "unusual-prices"
    )
    sale = (
        "alternatestorecode",
        "billdate",
        "billnumber",
        "productcode",
        "quantity",
        "amount",
    )
    found = pick(priced, unusual, [*_PEER_GROUP_KEY, "unit_price"])
    return found.select(
        *POSITION_COLUMNS, *sale, *unusual.drop(*_PEER_GROUP_KEY).columns
    )
