"""Layout of the landing folder, which has one subfolder per source site.

::

    <site>/dump/sales{detail,abstract}monthly_YYYYMMDD*.zip   month to date, up to the day before
    <site>/history/WS_Mon_YYYY_Detail.csv                     one closed month
    <site>/masters/**/allminmax.csv                           the stocking policy
    <site>/ledgers/*.csv                                      headerless purchase ledgers
    <site>/exports/*.csv                                      registers with a preamble
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import truncate_to_month, parse_date, parse_stamp
from tillbook.functions.text import first_folder, matches
from tillbook.periods import MONTH_NAMES, detail_export_name
from tillbook.sources.files import FileSet

DETAIL = "detail"
ABSTRACT = "abstract"
CLOSED_MONTH = "history"
STRAY = "stray"

# Number of preamble lines before the header: in dumps and history files, and in register exports.
SALES_PREAMBLE_LINES = 5
EXPORT_PREAMBLE_LINES = 8

# Ledger layouts for site ledgers, and for site exports after the preamble.
LEDGER_LAYOUT = "purchase_a"
EXPORT_LAYOUT = "credit_a"

DUMPS = FileSet("*/dump", "sales{detail,abstract}monthly_*.zip")
HISTORY = FileSet(
    "*/history", f"WS_{{{','.join(MONTH_NAMES)}}}_{'[0-9]' * 4}_Detail.csv"
)
POLICIES = FileSet("*/masters", "allminmax.csv", nested=True)
LEDGERS = FileSet("*/ledgers", "*.csv")
EXPORTS = FileSet("*/exports", "*.csv")

_DUMP_PATH_PATTERN = (
    r"\A[^/]+/dump/sales(detail|abstract)monthly_([0-9]{8})[^/]*\.zip\z"
)
_OTHER_PATH_PATTERNS = {
    CLOSED_MONTH: rf"history/WS_({'|'.join(MONTH_NAMES)})_([0-9]{{4}})_Detail\.csv",
    "policy": r"masters/(?:[^/]*/)*allminmax\.csv",
    "ledger": r"ledgers/[^/]*\.csv",
    "export": r"exports/[^/]*\.csv",
}


def get_dump_file_set(dump_date: date) -> FileSet:
    return FileSet(
        DUMPS.folders, f"sales{{detail,abstract}}monthly_{dump_date:%Y%m%d}*.zip"
    )


def get_history_file_set(months: Iterable[date]) -> FileSet:
    return FileSet(HISTORY.folders, f"{{{','.join(map(detail_export_name, months))}}}")


def is_from_dump(kind: str) -> Column:
    """Check whether a row's ``source_file``, assumed to be a dump, is of the given kind."""
    return F.col("source_file").contains(f"/dump/sales{kind}monthly_")


def identify_files(files: DataFrame) -> DataFrame:
    """Add ``site``, ``file_kind`` and, where applicable, ``dump_date`` and ``report_month``."""
    path = F.col("file_path")
    dump_date = parse_stamp(F.regexp_extract(path, _DUMP_PATH_PATTERN, 2))
    kind = F.when(dump_date.isNotNull(), F.regexp_extract(path, _DUMP_PATH_PATTERN, 1))
    for name, pattern in _OTHER_PATH_PATTERNS.items():
        kind = kind.when(matches(path, f"[^/]+/{pattern}"), name)
    name, year = (
        F.regexp_extract(path, _OTHER_PATH_PATTERNS[CLOSED_MONTH], group)
        for group in (1, 2)
    )
    closed_month = F.when(kind == CLOSED_MONTH, F.concat_ws("-", F.lit(1), name, year))
    report_month = F.coalesce(
        truncate_to_month(F.date_sub(dump_date, 1)),
        parse_date(closed_month, "d-MMM-yyyy"),
    )
    metadata = {
        "file_kind": kind.otherwise(STRAY),
        "dump_date": dump_date,
        "report_month": report_month,
    }
    return files.withColumns({"site": first_folder(path), **metadata})


def identify_dumps(files: DataFrame) -> DataFrame:
    """Filter to dumps by ``file_path``, and add their site, kind, dump date and report month."""
    candidates = files.withColumns(
        {
            "site": first_folder("file_path"),
            "dump_kind": F.regexp_extract("file_path", _DUMP_PATH_PATTERN, 1),
            "dump_date": parse_stamp(
                F.regexp_extract("file_path", _DUMP_PATH_PATTERN, 2)
            ),
        }
    )
    dumps = candidates.filter(F.col("dump_date").isNotNull())
    return dumps.withColumn(
        "report_month", truncate_to_month(F.date_sub("dump_date", 1))
    )
