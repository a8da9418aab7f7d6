"""Select and compare the month-to-date snapshots that sites deliver daily.

``files`` has one row per landed file: ``file_path``, ``arrived_at``, and its content or location.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.measures import null_to_zero, to_cents, to_money
from tillbook.functions.text import first_folder
from tillbook.operators.relational import lookup
from tillbook.operators.till_dates import parse_and_filter_dates
from tillbook.sources.archives import with_defects
from tillbook.sources.landing import ABSTRACT, DETAIL, identify_dumps

SITE_MONTH_KEY = ["site", "report_month"]
RECENCY_ORDER = ["dump_date", "arrived_at", "file_path"]


def select_latest_valid_dumps(dumps: DataFrame) -> DataFrame:
    """Return the candidate count and the latest valid dump by arrival time per site and kind."""
    latest_valid = F.max(
        F.when(F.col("defect").isNull(), F.struct("arrived_at", "file_path"))
    )
    return dumps.groupBy("site", "dump_kind").agg(
        F.count("*").alias("candidates"), latest_valid["file_path"].alias("file_path")
    )


def flag_superseding_files(
    incoming: DataFrame, stored: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add ``outranks``: true if a file's site and month have no stored file or a lower-ranked one."""
    current = stored.select(*SITE_MONTH_KEY, F.struct(*order_by).alias("current"))
    supersedes = F.col("current").isNull() | (F.struct(*order_by) > F.col("current"))
    return (
        incoming.join(current, SITE_MONTH_KEY, "left")
        .withColumn("outranks", supersedes)
        .drop("current")
    )


def drop_status(files: DataFrame, day: date) -> DataFrame:
    """Return the day's selected dump and delivery status per kind for every site in ``files``."""
    day_dumps = identify_dumps(files).filter(F.col("dump_date") == day)
    latest_dumps = select_latest_valid_dumps(with_defects(day_dumps))
    sites = files.select(first_folder("file_path").alias("site")).dropna().distinct()
    expected = sites.withColumn("dump_kind", F.explode(F.lit([DETAIL, ABSTRACT])))
    status = (
        F.when(F.col("file_path").isNotNull(), "ok")
        .when(F.col("candidates") > 0, "unreadable")
        .otherwise("missing")
    )
    return expected.join(latest_dumps, ["site", "dump_kind"], "left").withColumns(
        {"candidates": null_to_zero("candidates"), "drop_status": status}
    )


def diff_snapshots(dumps: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the bills that differ between consecutive valid detail dumps of a site and month.

    Each line enters one aggregation twice: as new for its own dump and as old for the next.
    This needs a single shuffle, whereas joining each dump to its predecessor would need three.
    """
    bill_key = ["storecode", "billdate", "billseries", "billnumber"]
    next_file = F.lead("file_path").over(
        Window.partitionBy(*SITE_MONTH_KEY).orderBy(*RECENCY_ORDER)
    )
    successors = dumps.select(
        F.col("file_path").alias("source_file"), next_file.alias("next_file")
    )
    valid_lines = parse_and_filter_dates(lines.dropna(subset=bill_key), "billdate")
    exploded = lookup(valid_lines, successors, ["source_file"], "inner").select(
        *bill_key,
        null_to_zero(to_cents("amount")).alias("cents"),
        F.posexplode(F.array("next_file", "source_file")).alias("side", "source_file"),
    )
    measures = []
    for side, version in enumerate(("old", "new")):
        matches_side = F.col("side") == side
        measures.append(F.sum(F.when(matches_side, 1)).alias(f"{version}_lines"))
        measures.append(
            to_money(F.sum(F.when(matches_side, F.col("cents")))).alias(
                f"{version}_amount"
            )
        )
    bill_totals = (
        exploded.dropna(subset="source_file")
        .groupBy("source_file", *bill_key)
        .agg(*measures)
    )

    old, new = (
        F.array(f"{version}_lines", f"{version}_amount") for version in ("old", "new")
    )
    change_kind = (
        F.when(F.col("old_lines").isNull(), "added")
        .when(F.col("new_lines").isNull(), "removed")
        .when(old != new, "changed")
    )
    return bill_totals.filter(change_kind.isNotNull()).select(
        "source_file",
        *bill_key,
        change_kind.alias("change_kind"),
        *bill_totals.drop("source_file", *bill_key).columns,
    )
