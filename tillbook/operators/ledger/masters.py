"""Master data from the accounting service: customers, vendors, items and tax registrations.

Names are matched exactly. If a name has multiple entries, the latest takes precedence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import total
from tillbook.functions.text import blank_to_null, is_filled
from tillbook.operators.graphs import connected_components
from tillbook.operators.ledger.segments import LINE, is_header, party_kind
from tillbook.operators.relational import first_per_key, last_per_key, lookup
from tillbook.operators.spelling import find_fuzzy_matches
from tillbook.workspace import materialize

NAME_KEYS = ["master_kind", "entry_name"]
KINDS_WITH_IDS = ("customer", "vendor", "item")
TAX_TYPE = "tax_type"


def current_entries(masters: DataFrame) -> DataFrame:
    """Return the latest value for each name, excluding names whose latest value is blank."""
    named_entries = masters.filter(is_filled("entry_name")).select(
        *NAME_KEYS, "entry_no", "entry_value"
    )
    return (
        last_per_key(named_entries, NAME_KEYS, ["entry_no"])
        .filter(is_filled("entry_value"))
        .drop("entry_no")
    )


def values_by_name(masters: DataFrame, *extra_group_keys: str) -> DataFrame:
    """Pivot each name's latest values to a column per master kind, so one join serves all lookups."""
    entry = F.struct("entry_no", blank_to_null("entry_value").alias("value"))
    latest_values = [
        F.max(F.when(F.col("master_kind") == kind, entry))["value"].alias(kind)
        for kind in (*KINDS_WITH_IDS, TAX_TYPE)
    ]
    return (
        masters.filter(is_filled("entry_name"))
        .groupBy("entry_name", *extra_group_keys)
        .agg(*latest_values)
    )


def name_versions(masters: DataFrame) -> DataFrame:
    """Return each name's latest entry, version count and first export date."""
    entries = masters.filter(is_filled("entry_name")).withColumns(
        {"versions": F.lit(1), "first_exported": F.col("exported_on")}
    )
    return merge_name_versions(entries)


def merge_name_versions(versions: DataFrame) -> DataFrame:
    """Merge :func:`name_versions` results from different exports, in any order."""
    return (
        versions.groupBy(*NAME_KEYS)
        .agg(
            F.max(F.struct("entry_no", "entry_value")).alias("latest"),
            total("versions").alias("versions"),
            F.min("first_exported").alias("first_exported"),
        )
        .select(*NAME_KEYS, "latest.*", "versions", "first_exported")
    )


def used_names(segments: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each row into the lookup keys it needs, as ``master_kind`` and ``entry_name``."""
    master_kinds = F.array(
        F.when(is_header(), party_kind()),
        F.when(is_header() & F.col("tax_type_by_party"), TAX_TYPE),
        F.when((F.col("row_kind") == LINE) & ~F.col("is_service"), "item"),
    )
    return segments.select(
        F.explode(master_kinds).alias("master_kind"), "entry_name", *extra_columns
    ).dropna()


def unmatched_names(segments: DataFrame, masters: DataFrame) -> DataFrame:
    """Return referenced names that have no current master entry, with row and file counts."""
    return (
        used_names(segments, "source_file")
        .groupBy(*NAME_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("source_file").alias("n_files"),
        )
        .join(current_entries(masters), NAME_KEYS, "left_anti")
    )


def suggest_names(names: DataFrame, masters: DataFrame) -> DataFrame:
    """Suggest the closest master entry of the same kind for each name, within edit distance 2.

    Matching ignores case and leading or trailing spaces.
    """
    normalized_name = F.lower(F.trim("entry_name"))
    unmatched = materialize(
        names.select(*NAME_KEYS, normalized_name.alias("text")), "unmatched-names"
    )
    entries = current_entries(masters).select(
        "master_kind",
        normalized_name.alias("match"),
        F.col("entry_name").alias("suggested_name"),
        F.col("entry_value").alias("suggested_value"),
    )
    entries = first_per_key(entries, ["master_kind", "match"], ["suggested_name"])
    entries = materialize(entries, "master-spellings")
    candidates = find_fuzzy_matches(unmatched, entries, ["master_kind"]).join(
        entries, ["master_kind", "match"]
    )
    best_matches = first_per_key(
        candidates, ["master_kind", "text"], ["distance", "suggested_name"]
    )
    return unmatched.join(best_matches, ["master_kind", "text"], "left").select(
        *NAME_KEYS, "suggested_name", "suggested_value", "distance"
    )


def identity_groups(masters: DataFrame) -> DataFrame:
    """Group names that refer to the same party or item, using connected components on shared IDs."""
    is_valid = is_filled("entry_name") & is_filled("entry_value")
    entries = masters.filter(F.col("master_kind").isin(*KINDS_WITH_IDS) & is_valid)
    entries = entries.withColumn("node", F.struct(*NAME_KEYS))

    # An edge from each name to the minimum name with its ID gives the same components as all pairs.
    id_keys = ["master_kind", "entry_value"]
    min_nodes = entries.groupBy(*id_keys).agg(F.min("node").alias("other"))
    edges = lookup(entries, min_nodes, id_keys).select(
        F.col("node").alias("one"), "other"
    )
    grouped_entries = lookup(entries, connected_components(edges), ["node"]).select(
        *NAME_KEYS,
        "entry_no",
        "entry_value",
        F.coalesce("lowest.entry_name", "entry_name").alias("group_name"),
    )
    grouped_entries = materialize(grouped_entries, "grouped-entries")

    group_keys = ["master_kind", "group_name"]
    group_stats = grouped_entries.groupBy(*group_keys).agg(
        F.count_distinct("entry_name").alias("n_names"),
        F.count_distinct("entry_value").alias("n_ids"),
        F.max_by("entry_value", "entry_no").alias("current_id"),
    )
    members = grouped_entries.select(*NAME_KEYS, "group_name").distinct()
    return lookup(members, group_stats, group_keys).select(
        *members.columns, "n_names", "n_ids", "current_id"
    )
