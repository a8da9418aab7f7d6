"""JSON Lines sink for accounting documents, with rejected rows stored alongside as Parquet."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillbook import storage
from tillbook.operators.ledger.documents import DOCUMENT_SCHEMA, document_bodies
from tillbook.operators.ledger.layouts import Accounts
from tillbook.operators.ledger.validation import rejected_rows
from tillbook.workspace import run_concurrently


def _read(spark: SparkSession, path: str) -> DataFrame:
    documents = spark.read.schema(DOCUMENT_SCHEMA).option("mode", "FAILFAST").json(path)
    return documents.select(*DOCUMENT_SCHEMA.names)


def read_documents(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all appended documents as nested rows."""
    storage.make_folder(spark, f"{output_dir}/documents")
    return _read(spark, f"{output_dir}/documents")


def append_documents(
    validated: DataFrame,
    raw_rows: DataFrame,
    output_dir: str,
    accounts: Accounts = Accounts(),
    batch_id: int | str | None = None,
) -> DataFrame:
    """Append accepted documents to ``documents`` and the rows of rejected ones to ``rejects``.

    Each batch is written to its own partition, so reusing a ``batch_id`` overwrites that batch
    instead of duplicating it. Reads back and returns this batch's documents. ``validated`` is
    read several times and should be materialized.
    """
    spark = validated.sparkSession
    partition = f"batch={uuid.uuid4().hex if batch_id is None else batch_id}"
    accepted_path = f"{output_dir}/documents/{partition}"
    rejected_path = f"{output_dir}/rejects/{partition}"

    def write_accepted() -> None:
        document_bodies(validated, accounts).select("body").write.mode(
            "overwrite"
        ).text(accepted_path)

    def write_rejected() -> None:
        rejected_rows(validated, raw_rows).write.parquet(
            rejected_path, mode="overwrite"
        )

    run_concurrently(spark, write_accepted, write_rejected)
    return _read(spark, accepted_path)
