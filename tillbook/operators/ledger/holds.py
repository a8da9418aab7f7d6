"""Find the earliest date on which the master data allows a document to be posted.

Each ``exported_on`` defines a snapshot of all entries exported up to that date. A later entry with
a blank value acts as a tombstone, so a document needs one snapshot in which all its names resolve.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.text import is_filled
from tillbook.operators.ledger.layouts import Accounts
from tillbook.operators.ledger.masters import NAME_KEYS, used_names, values_by_name
from tillbook.operators.ledger.validation import DOCUMENT_KEYS, validate_enriched_rows
from tillbook.operators.relational import parse_or_drop, last_per_key, lookup
from tillbook.workspace import materialize


def _availability_changes(masters: DataFrame) -> DataFrame:
    """Return the export dates on which a name becomes available (``step`` 1) or unavailable (-1)."""
    latest_per_export = last_per_key(masters, [*NAME_KEYS, "exported_on"], ["entry_no"])
    name_window = Window.partitionBy(*NAME_KEYS).orderBy("exported_on")
    latest_entry = F.max(F.struct("entry_no", "entry_value")).over(name_window)
    return (
        latest_per_export.withColumn(
            "usable", is_filled(latest_entry["entry_value"]).cast("int")
        )
        .withColumn(
            "step", F.col("usable") - F.lag("usable", default=0).over(name_window)
        )
        .filter(F.col("step") != 0)
        .select(*NAME_KEYS, "exported_on", "step")
    )


def release_dates(segments: DataFrame, masters: DataFrame) -> DataFrame:
    """Return the first snapshot date on which all of a document's names resolve, per document.

    Each change toggles a name's availability, so it is available after an odd number of changes.
    """
    sorted_dates = F.sort_array(F.collect_list("exported_on")).alias("changes")
    timelines = _availability_changes(masters).groupBy(*NAME_KEYS).agg(sorted_dates)
    names_by_document = lookup(
        used_names(segments, *DOCUMENT_KEYS), timelines, NAME_KEYS
    ).groupBy(*DOCUMENT_KEYS)
    documents = names_by_document.agg(
        F.collect_set(F.coalesce("changes", F.array())).alias("timelines")
    )

    def all_names_available(as_of_date: Column) -> Column:
        def is_available(change_dates: Column) -> Column:
            return (
                F.size(
                    F.filter(
                        change_dates, lambda change_date: change_date <= as_of_date
                    )
                )
                % 2
                == 1
            )

        return F.forall("timelines", is_available)

    release_date = F.array_min(
        F.filter(F.array_distinct(F.flatten("timelines")), all_names_available)
    )
    return parse_or_drop(documents, released_on=release_date).drop("timelines")


def validate_at_release(
    segments: DataFrame, releases: DataFrame, masters: DataFrame, accounts: Accounts
) -> DataFrame:
    """Validate the rows of the documents in :func:`release_dates`, using IDs as of their release.

    Each ``header`` also carries ``released_on``, so ``releases`` is read only once and does not
    need to be materialized.
    """
    releasable_rows = materialize(
        lookup(segments, releases, DOCUMENT_KEYS, "inner"), "releasable-rows"
    )
    required_names = releasable_rows.select("entry_name", "released_on").distinct()
    entries_at_release = required_names.join(masters, "entry_name").filter(
        "exported_on <= released_on"
    )
    values_at_release = values_by_name(entries_at_release, "released_on")
    enriched_rows = lookup(releasable_rows, values_at_release, required_names.columns)
    header_with_release = F.col("header").withField("released_on", F.col("released_on"))
    return validate_enriched_rows(
        enriched_rows.withColumn("header", header_with_release), accounts
    )
