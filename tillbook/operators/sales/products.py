"""Enrich lines with product attributes from manually maintained master data.

Master lists may contain duplicates. The first row per product is kept, so joins never fan out.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.retail import has_label
from tillbook.operators.relational import first_per_key, flag_members, lookup
from tillbook.rules import ACUTE, LabelRule


@dataclass(frozen=True)
class ProductMasters:
    labels: DataFrame
    chronic: DataFrame
    multivitamins: DataFrame
    policy: DataFrame


def deduplicate_products(master: DataFrame, attribute: str) -> DataFrame:
    """Return one row per product, taking ``attribute`` from its first row."""
    products = master.select("productcode", "row_pos", attribute).dropna(
        subset="productcode"
    )
    return first_per_key(products, ["productcode"], ["row_pos"]).drop("row_pos")


def with_label_flags(
    lines: DataFrame, labels: DataFrame, flag_rules: Mapping[str, LabelRule]
) -> DataFrame:
    """Add a boolean column per label rule. Rules are evaluated per product rather than per line."""
    flag_columns = [has_label(rule).alias(flag) for flag, rule in flag_rules.items()]
    products = deduplicate_products(labels, "mislabel").select(
        "productcode", *flag_columns
    )
    return lookup(lines, products, ["productcode"])


def with_product_class(lines: DataFrame, chronic: DataFrame) -> DataFrame:
    """Add ``acutechronic``, defaulting to acute for unclassified products."""
    classified = lookup(
        lines, deduplicate_products(chronic, "acutechronic"), ["productcode"]
    )
    return classified.withColumn(
        "acutechronic", F.coalesce("acutechronic", F.lit(ACUTE))
    )


def with_multivitamin_flag(lines: DataFrame, multivitamins: DataFrame) -> DataFrame:
    return flag_members(lines, multivitamins, ["productcode"], "is_multivitamin")


def get_policy_products(policy: DataFrame) -> DataFrame:
    """Return the products with a positive minimum stock level at each counter."""
    policy_products = policy.filter(F.col("minstock") > 0).select(
        "storecode", "productcode"
    )
    return policy_products.dropna().distinct().withColumn("on_policy", F.lit(True))


def with_policy_flag(lines: DataFrame, policy_products: DataFrame) -> DataFrame:
    """Add ``on_policy``: whether the counter and product appear in :func:`get_policy_products`."""
    flagged = lookup(lines, policy_products, ["storecode", "productcode"])
    return flagged.withColumn("on_policy", F.col("on_policy").isNotNull())
