"""Input tables and default dates shared by jobs."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook import storage
from tillbook.operators.sales.cleaning import (
    clean_lines,
    filter_by_period,
    filter_valid_headers,
)
from tillbook.operators.sales.products import ProductMasters
from tillbook.operators.stock.levels import filter_shop_batches
from tillbook.periods import Period, report_month
from tillbook.sources.buckets import read_bucketed
from tillbook.sources.tables import read_table, table_path

# Default run date and stock count date for date-dependent jobs.
RUN_DATE = date(2023, 6, 1)
STOCK_DATE = date(2023, 6, 10)
REPORT_MONTH = report_month(RUN_DATE)
REPORT_PERIOD = Period.months_until(REPORT_MONTH)

# Cleaned tables that a data directory may contain, and the source exports for each.
FACT_TABLE = "sales_lines"
HEADER_TABLE = "bill_headers"
_EXPORTS = {FACT_TABLE: "sales_detail", HEADER_TABLE: "sales_abstract"}


class StaleFactTableError(RuntimeError):
    """Raised when a cleaned table's source exports have changed since it was built."""


@dataclass(frozen=True)
class Tables:
    """Reader for the tables in a data directory. Index by name to read a table as stored."""

    spark: SparkSession
    data_dir: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def lines(self, period: Period | None = None) -> DataFrame:
        """Read cleaned bill lines from the fact table, falling back to cleaning the raw exports."""
        if (stored := self._clean_table(FACT_TABLE)) is None:
            return clean_lines(self["sales_detail"], period)
        return filter_by_period(stored, period)

    def headers(self, period: Period | None = None) -> DataFrame:
        """Read valid bill headers from the header table, falling back to the raw exports."""
        if (stored := self._clean_table(HEADER_TABLE)) is None:
            return filter_valid_headers(self["sales_abstract"], period)
        return filter_by_period(stored, period).drop("month")

    def _clean_table(self, name: str) -> DataFrame | None:
        """Read a cleaned table if present, raising :class:`StaleFactTableError` if it is stale."""
        path = table_path(self.data_dir, name)
        if not storage.exists(self.spark, f"{path}/_SUCCESS"):
            return None
        has_exports = storage.exists(
            self.spark, table_path(self.data_dir, _EXPORTS[name])
        )
        if has_exports and not storage.exists(
            self.spark, f"{path}/{self.exports_marker(name)}"
        ):
            raise StaleFactTableError(
                f"{_EXPORTS[name]} has changed; make {path} again"
            )
        return read_bucketed(self.spark, path)

    def exports_marker(self, name: str = FACT_TABLE) -> str:
        """Return a marker file name that fingerprints the source files' names, sizes and mtimes."""
        files = sorted(
            storage.walk(self.spark, table_path(self.data_dir, _EXPORTS[name]))
        )
        return f"_made_from_{hashlib.sha256(repr(files).encode()).hexdigest()}"

    def batches(self) -> DataFrame:
        return filter_shop_batches(self["batch_stock"])

    def product_masters(self) -> ProductMasters:
        return ProductMasters(
            labels=self["product_labels"],
            chronic=self["chronic_products"],
            multivitamins=self["multivitamin_products"],
            policy=self["stock_policy"],
        )
