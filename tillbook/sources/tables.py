"""Read the input tables, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.schemas import TABLE_SCHEMAS, check_schema

# Approximate micro-batch size when a stream processes a backlog.
BATCH_BYTES = 64 << 30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, verify: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    Columns missing from the files are read as null. ``verify`` validates the stored schema first
    and raises instead; jobs should use it before overwriting any data.
    """
    path = table_path(data_dir, name)
    if verify:
        check_schema(name, spark.read.parquet(path).schema)
    return (
        spark.read.schema(TABLE_SCHEMAS[name])
        .parquet(path)
        .selectExpr(TABLE_SCHEMAS[name].names)
    )


def stream_table(
    spark: SparkSession, input_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files of a table as they arrive at any depth under ``input_dir``."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    )
    return reader.schema(TABLE_SCHEMAS[name]).parquet(input_dir)
