"""Encode each key's active months as one bitmask per year, for compact storage and cheap merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_month_masks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one ``mask`` per key and ``year``, with January as the least significant bit."""
    month_bit = F.call_function("shiftleft", F.lit(1), F.month("month") - 1)
    return merge_masks(
        df.withColumns({"year": F.year("month"), "mask": month_bit}), keys
    )


def merge_masks(masks: DataFrame, keys: Sequence[str]) -> DataFrame:
    return masks.groupBy(*keys, "year").agg(F.bit_or("mask").alias("mask"))


def explode_month_masks(masks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each mask into one ``month`` row per set bit."""
    month_numbers = F.filter(
        F.sequence(F.lit(1), F.lit(12)), lambda n: F.bit_get("mask", n - 1) == 1
    )
    months = F.transform(month_numbers, lambda n: F.make_date("year", n, F.lit(1)))
    return masks.select(*keys, F.explode(months).alias("month"))
