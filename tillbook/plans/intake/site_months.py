"""Tables loaded incrementally from the top-ranked landed sales file for each site and month."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import among
from tillbook.operators.relational import lookup
from tillbook.operators.running import add_running_aggs_by_order, running_sum
from tillbook.operators.sales import cleaning
from tillbook.operators.sales.dumps import (
    RECENCY_ORDER,
    SITE_MONTH_KEY,
    flag_superseding_files,
)
from tillbook.schemas import (
    DATE,
    DETAIL_COLUMNS,
    LONG,
    POSITION_COLUMNS,
    TABLE_SCHEMAS,
    TEXT,
    TIMESTAMP,
    make_schema,
)
from tillbook.sinks.stored_table import StoredTable, append_new, read_appended
from tillbook.sources import landing
from tillbook.sources.archives import unzip
from tillbook.sources.csv_lines import ParsedCsv, parse_with_header
from tillbook.sources.landing import CLOSED_MONTH, DETAIL, SALES_PREAMBLE_LINES
from tillbook.sources.listing import FILE_VERSION_COLUMNS, read_text
from tillbook.sources.records import TextLines
from tillbook.workspace import materialize, run_concurrently, short_lived_scratch

# A closed month's history file takes precedence over all dumps for that month.
_RANK_COLUMNS = ["is_closed", *RECENCY_ORDER, "n_bytes"]
_FILE_SCHEMA = make_schema(
    site=TEXT,
    report_month=DATE,
    dump_date=DATE,
    arrived_at=TIMESTAMP,
    file_path=TEXT,
    n_bytes=LONG,
).add("is_closed", "boolean")

# The site that a row's partition is named after. If null, the row's own site is used.
_HOST_COL = "host_site"
# A run creates about NEW_PARTS new partitions, and more only if needed to limit each to about
# PART_BYTES of input.
NEW_PARTS = 64
PART_BYTES = 32 << 20


@dataclass(frozen=True)
class SiteMonthTable:
    """A table built by applying ``summarize`` to the cleaned lines of each site-month's top-ranked file.

    Each site-month has an extra metadata row that records its source file in ``origin``. Data and
    metadata are therefore replaced together, and an interrupted run is safe to retry. Invalid input
    is written to the table's own ``quarantine`` without duplicates.

    Attributes:
        summarize: Transformation applied to the cleaned lines. Must preserve ``source_file``.
        by_site: Partition each month by site, so a late-arriving file rewrites only one small
            partition. If a run loads many small sites, adjacent sites share a partition, because
            the per-directory overhead outweighs their data. Use this for large tables; small
            tables are better off with one partition per month.
        keep_dropped: Also quarantine the rows dropped during cleaning.
    """

    spark: SparkSession
    path: str
    summarize: Callable[[DataFrame], DataFrame]
    by_site: bool = False
    keep_dropped: bool = False

    def read(self, months: Iterable[date] | None = None) -> DataFrame:
        """Return the data rows with ``site`` and ``report_month``, optionally filtered by report month."""
        rows = self._table.read().filter(F.isnull("origin")).drop("origin", _HOST_COL)
        return rows if months is None else rows.filter(among("report_month", months))

    def take_in(self, listing: DataFrame) -> None:
        """Overwrite site-months for which ``listing`` has a superseding history file or readable dump.

        Files that an earlier run saw with the same size and arrival time are not opened.
        """
        with short_lived_scratch(self.spark):
            current_files = self._origins()
            new_files = materialize(
                self._fresh(listing, current_files.drop(_HOST_COL)), "fresh-files"
            )
            closed_flags = new_files.agg(F.collect_set("is_closed")).first()[0]
            readers = [
                self._read_closed if is_closed else self._read_dumps
                for is_closed in closed_flags
            ]
            if not readers:
                return
            texts, chosen = zip(
                *run_concurrently(
                    self.spark, *(partial(reader, new_files) for reader in readers)
                )
            )
            records = reduce(TextLines.union, texts).records(SALES_PREAMBLE_LINES)
            csv = parse_with_header(
                records, DETAIL_COLUMNS, SALES_PREAMBLE_LINES, store=True
            )
            self._replace(
                csv, self._with_hosts(reduce(DataFrame.union, chosen), current_files)
            )
            if False in closed_flags:
                dumps = new_files.filter(~F.col("is_closed")).select(
                    *FILE_VERSION_COLUMNS
                )
                dumps.write.parquet(f"{self.path}/seen_dumps", mode="append")

    @cached_property
    def _table(self) -> StoredTable:
        schemas = TABLE_SCHEMAS["sales_detail"], _FILE_SCHEMA
        lines, files = (self.spark.read.schema(schema).parquet() for schema in schemas)
        rows = self._rows(lines, files.withColumn(_HOST_COL, F.col("site")))
        partition_key = F.concat_ws(
            "_", "report_month", *[F.coalesce(_HOST_COL, "site")] * self.by_site
        )
        return StoredTable.like(rows, self.path, partition_key)

    def _rows(self, raw_lines: DataFrame, chosen: DataFrame) -> DataFrame:
        file_metadata = chosen.select(
            F.col("file_path").alias("source_file"), *SITE_MONTH_KEY, _HOST_COL
        )
        rows = self.summarize(cleaning.clean_lines(raw_lines))
        origin_rows = chosen.select(
            *SITE_MONTH_KEY, _HOST_COL, F.struct(*_RANK_COLUMNS).alias("origin")
        )
        return lookup(rows, file_metadata, ["source_file"], "inner").unionByName(
            origin_rows, True
        )

    def _origins(self) -> DataFrame:
        """Return the source file and partition host site of each stored site-month."""
        origin_rows = self._table.read().dropna(subset="origin")
        return origin_rows.select(
            *SITE_MONTH_KEY, "origin.*", F.coalesce(_HOST_COL, "site").alias(_HOST_COL)
        )

    def _with_hosts(self, chosen: DataFrame, current_files: DataFrame) -> DataFrame:
        """Distribute new site-months across new partitions. Existing ones never change partition."""
        if not self.by_site:
            return chosen.withColumn(_HOST_COL, F.lit(None).cast(TEXT))
        assignments = chosen.join(
            current_files.select(*SITE_MONTH_KEY, _HOST_COL), SITE_MONTH_KEY, "left"
        )
        assignments = materialize(assignments, "chosen-files")
        new_site_months = assignments.filter(F.isnull(_HOST_COL))
        sites_per_partition = math.ceil(new_site_months.count() / NEW_PARTS)
        if sites_per_partition <= 1:
            return assignments.withColumn(_HOST_COL, F.coalesce(_HOST_COL, "site"))
        running_totals = {
            "sites": running_sum(F.lit(1)),
            "bytes": running_sum("n_bytes"),
        }
        host_window = Window.partitionBy(
            "report_month",
            F.ceil(F.col("sites") / sites_per_partition),
            F.ceil(F.col("bytes") / PART_BYTES),
        )
        new_site_months = add_running_aggs_by_order(
            new_site_months, ["report_month"], ["site"], running_totals
        )
        new_site_months = new_site_months.withColumn(
            _HOST_COL, F.min("site").over(host_window)
        ).drop(*running_totals)
        return materialize(
            assignments.dropna(subset=_HOST_COL).unionByName(new_site_months),
            "hosted-files",
        )

    def _fresh(self, listing: DataFrame, current_files: DataFrame) -> DataFrame:
        """Return unseen sales files, with ``outranks`` marking those that supersede the current file."""
        files = landing.identify_files(listing).filter(
            F.col("file_kind").isin(DETAIL, CLOSED_MONTH)
        )
        files = files.withColumn("is_closed", F.col("file_kind") == CLOSED_MONTH)
        files = files.dropna(subset="report_month").select(
            *_FILE_SCHEMA.names, "location"
        )
        seen_files = current_files.select(*FILE_VERSION_COLUMNS)
        seen_files = seen_files.union(
            read_appended(self.spark, f"{self.path}/seen_dumps", seen_files.schema)
        )
        return flag_superseding_files(
            files.join(seen_files, FILE_VERSION_COLUMNS, "left_anti"),
            current_files,
            _RANK_COLUMNS,
        )

    def _read_closed(self, new_files: DataFrame) -> tuple[TextLines, DataFrame]:
        """Read the new history files. A site-month has only one, so a new file is always selected."""
        chosen = new_files.filter("is_closed")
        return read_text(chosen), chosen.select(*_FILE_SCHEMA.names)

    def _read_dumps(self, new_files: DataFrame) -> tuple[TextLines, DataFrame]:
        has_history_file = F.max("is_closed").over(Window.partitionBy(*SITE_MONTH_KEY))
        dumps = new_files.withColumn(
            "outranks", F.col("outranks") & ~has_history_file
        ).filter("not is_closed")
        text, archives = unzip(
            dumps, one_per=SITE_MONTH_KEY, rank=RECENCY_ORDER, wanted=F.col("outranks")
        )
        corrupt_archives = archives.dropna(subset="defect").select(
            *FILE_VERSION_COLUMNS, "defect"
        )
        append_new(
            corrupt_archives, f"{self.path}/quarantine/dumps", FILE_VERSION_COLUMNS
        )
        return text, archives.filter("chosen").select(*_FILE_SCHEMA.names)

    def _replace(self, csv: ParsedCsv, chosen: DataFrame) -> None:
        def stage_partitions():
            partitions = self._table.parts_of(chosen)
            existing_rows = self._table.read(partitions)
            unchanged_rows = lookup(
                existing_rows,
                chosen.select(*SITE_MONTH_KEY),
                SITE_MONTH_KEY,
                "left_anti",
            )
            return self._table.draft_parts(
                self._rows(csv.rows, chosen).unionByName(unchanged_rows), partitions
            )

        rejects = {"lines": csv.malformed}
        if self.keep_dropped:
            rejects["rows"] = cleaning.get_rejected_lines(csv.rows)
        quarantine_tasks = (
            partial(
                append_new, rows, f"{self.path}/quarantine/{name}", POSITION_COLUMNS
            )
            for name, rows in rejects.items()
        )
        run_concurrently(self.spark, stage_partitions, *quarantine_tasks)[0].switch()
