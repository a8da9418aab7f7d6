"""Hash-bucketed Parquet tables that can be joined on a shared bucket key without a shuffle.

Spark reads bucketing metadata only from its catalog. The layout is stored in the table directory
and registered as an external table in the session catalog on read, so no persistent metastore is
needed.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook import storage
from tillbook.operators.relational import mark_bucketed

_LAYOUT_FILE = "_buckets.json"


def write_bucketed(
    rows: DataFrame,
    path: str,
    partition_col: str,
    keys: Sequence[str],
    num_buckets: int,
) -> None:
    """Overwrite ``path`` with one sorted file per partition and bucket."""
    spark = rows.sparkSession
    table = f"tillbook_{uuid.uuid4().hex}"
    writer = rows.repartition(num_buckets, *keys).write.partitionBy(partition_col)
    writer = writer.bucketBy(num_buckets, *keys).sortBy(*keys)
    writer.saveAsTable(
        table, "parquet", "overwrite", path=storage.qualify_path(spark, path)
    )
    spark.sql(f"DROP TABLE {table}")
    layout = {
        "written_as": table,
        "partition": partition_col,
        "keys": keys,
        "buckets": num_buckets,
    }
    layout["columns"] = rows.dtypes
    storage.write_new(spark, f"{path}/{_LAYOUT_FILE}", json.dumps(layout))


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet directory, applying its bucketing metadata if present."""
    if not storage.exists(spark, f"{path}/{_LAYOUT_FILE}"):
        return spark.read.parquet(path)
    layout_json = storage.read_text(spark, f"{path}/{_LAYOUT_FILE}")
    path = storage.qualify_path(spark, path)
    layout = json.loads(layout_json)
    table = f"tillbook_{hashlib.sha256((path + layout_json).encode()).hexdigest()[:32]}"
    columns = ", ".join(map(" ".join, layout["columns"]))
    keys = ", ".join(layout["keys"])
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
        f"PARTITIONED BY ({layout['partition']}) CLUSTERED BY ({keys}) SORTED BY ({keys}) "
        f"INTO {layout['buckets']} BUCKETS LOCATION {{path}}",
        path=path,
    )
    spark.catalog.recoverPartitions(table)
    return mark_bucketed(spark.table(table), layout["keys"], layout["buckets"])
