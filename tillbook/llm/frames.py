"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

T = TypeVar("T")

# Parquet options that keep pages and row groups small for tables with multi-megabyte cells.
LARGE_CELL_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def cogroup(one: DataFrame, other: DataFrame, *keys: str) -> PandasCogroupedOps:
    """Cogroup two DataFrames by ``keys``, even if they derive from the same table."""
    one, other = (
        df.toDF(*df.columns).groupBy(*map(F.col, keys)) for df in (one, other)
    )
    return one.cogroup(other)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def cache_per_worker(factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that reuses one instance per Python worker, keeping its caches warm across tasks."""
    cache = SparkSession.active().sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create
