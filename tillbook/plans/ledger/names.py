"""Jobs that maintain the accounting service's master name lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.ledger import masters
from tillbook.operators.ledger.segments import segment
from tillbook.operators.relational import key_ranges
from tillbook.plans.inputs import Tables
from tillbook.sinks.stored_table import MergedTable
from tillbook.workspace import resolve_output_root

# Number of buckets in the lookup table, which is hash-partitioned by name.
_NAME_BUCKETS = 256


def unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the party and item names that appear in ledgers but not in the master data."""
    tables = Tables(spark, data_dir)
    return masters.unmatched_names(
        segment(tables["ledger_rows"]), tables["book_masters"]
    )


def suggest_master_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each unmatched name to a master entry to suggest a likely spelling correction."""
    names = unmatched_names(spark, data_dir)
    return masters.suggest_names(names, Tables(spark, data_dir)["book_masters"])


def master_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group master names that refer to the same party or item across renames and reissued IDs."""
    return masters.identity_groups(Tables(spark, data_dir)["book_masters"])


def merge_master_exports(entries: DataFrame, output_dir: str) -> DataFrame:
    """Upsert complete daily exports into the stored lookup table, skipping those already applied."""
    path = f"{output_dir}/master_names"
    bucket = F.pmod(F.xxhash64("entry_name"), _NAME_BUCKETS)
    versions = masters.name_versions(entries)
    lookup_table = MergedTable.like(versions, path, bucket, masters.merge_name_versions)
    lookup_table.load(entries, "exported_on", masters.name_versions)
    return lookup_table.read()


def master_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Upsert all master exports into the stored name-to-ID lookup table in batches."""
    entries = Tables(spark, data_dir)["book_masters"]
    output_root = resolve_output_root(spark, output_dir)
    for batch_filter in key_ranges(entries, "exported_on", batches):
        names = merge_master_exports(entries.filter(batch_filter), output_root)
    return names
