"""Running aggregates over groups that are too large for one task.

A window function processes each group in a single task, so groups are split into consecutive
blocks instead. Each block runs its own window and combines the result with the prefix aggregate
of the preceding blocks, which is computed from one summary row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.measures import null_to_zero
from tillbook.functions.text import as_column
from tillbook.workspace import materialize

BLOCK_COL = "_block"
BLOCK_ROWS = 65_536


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate and a function that merges its partial results from two adjacent row ranges."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    return RunningAggregate(
        as_column(value), F.sum, lambda a, b: null_to_zero(a) + null_to_zero(b)
    )


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(as_column(value), F.min, F.least)


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(as_column(value), F.max, F.greatest)


def add_running_aggs_by_position(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    aggs: dict[str, RunningAggregate],
    *,
    include_current: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add running aggregates ordered by an integer column that is unique within each non-null key.

    Blocks are ranges of that column, so each has at most ``block_rows`` rows.
    """
    start = F.col(position_col) - F.pmod(position_col, F.lit(block_rows))
    return _accumulate_across_blocks(
        df.withColumn(BLOCK_COL, start), keys, [position_col], aggs, include_current
    )


def add_running_aggs_by_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggs: dict[str, RunningAggregate],
    *,
    include_current: bool = True,
) -> DataFrame:
    """Add running aggregates over any ordering that has no ties within a non-null key.

    Blocks are Spark range partitions, which are balanced for any value distribution. Their bounds
    are sampled, so they are materialized: summaries and rows must see the same blocks, even on retry.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        BLOCK_COL, F.spark_partition_id()
    )
    return _accumulate_across_blocks(
        materialize(partitioned, "ranges"), keys, order_by, aggs, include_current
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Fill a column's nulls with the last preceding non-null value. Leading nulls stay null."""
    non_null_value = F.when(
        F.col(value_col).isNotNull(), F.struct(position_col, value_col)
    )
    filled = add_running_aggs_by_position(
        df,
        keys,
        position_col,
        {"_nearest": running_max(non_null_value)},
        block_rows=block_rows,
    )
    return filled.withColumn(value_col, F.col("_nearest")[value_col]).drop("_nearest")


def _accumulate_across_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggs: dict[str, RunningAggregate],
    include_current: bool,
) -> DataFrame:
    block_window = (
        Window.partitionBy(*keys, BLOCK_COL)
        .orderBy(*order_by)
        .rowsBetween(
            Window.unboundedPreceding, Window.currentRow if include_current else -1
        )
    )
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = {f"_carried_{name}": agg for name, agg in aggs.items()}

    summaries = df.groupBy(*keys, BLOCK_COL).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in prefix_aggs.items())
    )
    prefixes = summaries.withColumns(
        {
            name: agg.aggregate(F.col(name)).over(prefix_window)
            for name, agg in prefix_aggs.items()
        }
    )
    partials = df.withColumns(
        {
            name: agg.aggregate(agg.value).over(block_window)
            for name, agg in aggs.items()
        }
    )
    combined = {
        name: agg.combine(F.col(prefix_col), F.col(name))
        for name, (prefix_col, agg) in zip(aggs, prefix_aggs.items())
    }
    return (
        partials.join(prefixes, [*keys, BLOCK_COL], "left")
        .withColumns(combined)
        .drop(BLOCK_COL, *prefix_aggs)
    )
