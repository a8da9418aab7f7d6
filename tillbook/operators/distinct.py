"""Exact distinct counts using bitmaps that can be stored and merged later.

Each value is losslessly encoded as a ``block`` and one of that block's ``bits``. Set union is a
bitwise OR, and cardinality is the number of set bits. Bills and customers are numbered
consecutively, so one row represents up to 50 of them.

A block is a single 64-bit word, which lets Spark use its fast hash aggregation. A store has too few
bills per hour to justify the 4 kB blocks of ``bitmap_construct_agg``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import total
from tillbook.functions.text import as_column, parse_digits

_BLOCK_VALUES = 50


def encode_bitmap(value: Column | str) -> tuple[Column, Column]:
    """Encode a value, compared as a string, as ``block`` and ``bits``. Null gives an empty bitmap.

    The last two digits determine the bit. A string not ending in two digits gets its own block.
    """
    text = as_column(value).cast("string")
    suffix = F.when(
        F.octet_length(text) > 1, parse_digits(F.substring(text, -2, 2))
    ).cast("int")
    suffix_bucket = (suffix >= _BLOCK_VALUES).cast("int").cast("string")
    block = F.coalesce(
        F.concat(F.left(text, F.length(text) - 2), suffix_bucket),
        F.concat(text, F.lit(".")),
    )
    bit_position = F.coalesce(suffix % _BLOCK_VALUES, F.lit(0))
    bits = F.call_function("shiftleft", text.isNotNull().cast("long"), bit_position)
    return block.alias("block"), bits.alias("bits")


def union_bitmaps(
    bitmaps: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Union bitmaps by key and block, with any extra aggregates. Can be reapplied to its output."""
    return bitmaps.groupBy(*keys, "block").agg(
        F.bit_or("bits").alias("bits"), *extra_aggs
    )


def count(condition: Column | None = None) -> Column:
    """Return an aggregate expression that counts the distinct values in already merged bitmaps."""
    return total(F.bit_count("bits"), condition)
