"""Exact aggregate expressions. Empty sums return zero rather than null.

Money is summed as integer cents. That is as exact as summing decimals, covers the full range of
the money type, and is several times faster because the aggregation buffers stay 64-bit integers.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.text import as_column
from tillbook.schemas import MONEY


def to_cents(amount: Column | str) -> Column:
    return (as_column(amount) * 100).cast("long")


def to_money(cents: Column | str) -> Column:
    return (as_column(cents) * F.lit(Decimal("0.01"))).cast(MONEY)


def null_to_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum an integer column, optionally over only the rows matching ``condition``."""
    value = as_column(value)
    return null_to_zero(F.sum(value if condition is None else F.when(condition, value)))


def sum_money(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum a money column, optionally over only the rows matching ``condition``."""
    return to_money(total(to_cents(amount), condition))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def positive_count_and_mean(columns: Sequence[str]) -> tuple[Column, Column]:
    """Return the row-wise count and mean (to two decimals) of positive values in integer columns."""
    clamped_values = [F.greatest(F.col(name), F.lit(0)) for name in columns]
    count = reduce(operator.add, ((value > 0).cast("int") for value in clamped_values))
    mean = F.try_divide(
        reduce(operator.add, clamped_values).cast("decimal(20,0)"), count
    )
    return count, F.bround(mean, 2).cast("decimal(18,2)")
