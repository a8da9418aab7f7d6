"""CSV reports with headers, either fully overwritten or published as monthly partitions.

Published versions are immutable. Republishing a month writes a new numbered version and atomically
makes it current. Earlier versions remain readable.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tillbook import storage
from tillbook.functions.csv import as_cell, to_csv_cells
from tillbook.functions.dates import date_literal, truncate_to_month
from tillbook.operators.relational import is_first_in_partition
from tillbook.schemas import make_schema
from tillbook.sinks.versions import Draft, Versions
from tillbook.workspace import materialize, short_lived_scratch

MONTH_PARTITION_COLUMNS = ["report_year", "report_month"]

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}

# By default, Spark reads both an empty cell and a quoted empty string as null. Setting nullValue to
# a sentinel that no report contains means only unquoted empty cells are read as null.
_NULL_SENTINEL = "\x00null\x00"


def _csv_writer(report: DataFrame) -> DataFrameWriter:
    return report.write.mode("overwrite").options(
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **_CSV_OPTIONS
    )


def _csv_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    return spark.read.options(
        multiLine=True, nullValue=_NULL_SENTINEL, **_CSV_OPTIONS
    ).schema(schema)


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report, preserving whitespace, quotes, line breaks and empty strings."""
    storage.make_folder(spark, path)
    return _csv_reader(spark, schema).csv(path)


def write_report(report: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite the report at ``<output_dir>/<name>`` and read it back."""
    path = f"{output_dir}/{name}"
    _csv_writer(report).csv(path)
    return read_report(report.sparkSession, path, report.schema)


def write_wide_report(report: DataFrame, output_dir: str, name: str) -> None:
    """Overwrite a report, expanding each array into as many columns as the longest array needs.

    CSV lines are built as strings, because one very long array would otherwise produce a query plan
    with more columns than Spark can handle.
    """
    array_cols = [
        field.name for field in report.schema if isinstance(field.dataType, ArrayType)
    ]
    scalar_cols = report.drop(*array_cols).columns
    width = (
        report.agg(F.max(F.greatest(F.lit(1), *map(F.size, array_cols)))).first()[0]
        or 1
    )
    headers = [
        *scalar_cols,
        *(f"{array_col}_{i}" for array_col in array_cols for i in range(width)),
    ]
    line = F.concat_ws(
        ",",
        *map(as_cell, scalar_cols),
        *(to_csv_cells(array_col, width) for array_col in array_cols),
    )
    # Each task writes one file, so prepend the header to the first row of each partition.
    text = F.concat_ws("\n", F.when(is_first_in_partition(), ",".join(headers)), line)
    writer = report.select(text).write.mode("overwrite").option("maxRecordsPerFile", 0)
    writer.text(f"{output_dir}/{name}")


def published_path(output_dir: str, name: str) -> str:
    """Return a monthly report's root path, separate from any full report of the same name."""
    return f"{output_dir}/monthly/{name}"


def list_published_months(
    spark: SparkSession, output_dir: str, name: str
) -> list[date]:
    return sorted(
        map(date.fromisoformat, _get_current_versions(spark, output_dir, name).numbers)
    )


def _get_current_versions(spark: SparkSession, output_dir: str, name: str) -> Versions:
    return Versions.current(spark, published_path(output_dir, name))


def _folder(path: str, month: str, version: int) -> str:
    month_start = date.fromisoformat(month)
    return f"{path}/report_year={month_start.year}/report_month={month_start.month}/version={version}"


def _read(
    published: Versions,
    data_schema: StructType,
    month_versions: Iterable[tuple[str, int]],
) -> DataFrame:
    partition_schema = make_schema(
        **dict.fromkeys([*MONTH_PARTITION_COLUMNS, "version"], IntegerType())
    )
    reader = _csv_reader(published.spark, StructType([*data_schema, *partition_schema]))
    paths = [
        _folder(published.path, month, version) for month, version in month_versions
    ]
    return (reader.option("basePath", published.path) if paths else reader).csv(paths)


def _partition_month() -> Column:
    return F.make_date(*MONTH_PARTITION_COLUMNS, F.lit(1))


def read_published(
    spark: SparkSession, output_dir: str, name: str, data_schema: StructType
) -> DataFrame:
    """Read the current version of every month, with the year and month partition columns."""
    published = _get_current_versions(spark, output_dir, name)
    return _read(published, data_schema, published.numbers.items()).drop("version")


def read_month(
    spark: SparkSession,
    output_dir: str,
    name: str,
    data_schema: StructType,
    month: date,
    version: int | None = None,
) -> DataFrame:
    """Read one month at the given version, defaulting to the current one."""
    published = _get_current_versions(spark, output_dir, name)
    partition = month.replace(day=1).isoformat()
    current_version = published.numbers.get(partition, 0)
    version = current_version if version is None else version
    if not 1 <= version <= current_version:
        raise LookupError(
            f"{name} has {current_version} published versions of {partition}"
        )
    return _csv_reader(spark, data_schema).csv(
        _folder(published.path, partition, version)
    )


def read_versions(
    spark: SparkSession, output_dir: str, name: str, data_schema: StructType
) -> DataFrame:
    """Read all published versions, with ``month``, ``version`` and ``is_current`` columns."""
    published = _get_current_versions(spark, output_dir, name)
    current_versions = published.numbers.items()
    prior_versions = [
        (month, version)
        for month, latest in current_versions
        for version in range(1, latest)
    ]
    output_cols = _partition_month().alias("month"), "version", *data_schema.names
    history = _read(published, data_schema, prior_versions).select(
        *output_cols, F.lit(False).alias("is_current")
    )
    return history.union(
        _read(published, data_schema, current_versions).select(
            *output_cols, F.lit(True)
        )
    )


def write_draft(draft: Draft, report: DataFrame, date_col: Column) -> None:
    """Write each row to the draft version of its ``date_col`` month.

    Every month in the draft must receive at least one row.
    """
    version = draft.version_of(truncate_to_month(date_col))
    partition_cols = {
        "report_year": F.year(date_col),
        "report_month": F.month(date_col),
        "version": version,
    }
    writer = _csv_writer(report.filter(version.isNotNull()).withColumns(partition_cols))
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).csv(
        draft.base.path
    )


def _compute_fingerprints(
    rows: DataFrame, data_schema: StructType, month: Column
) -> dict[str, tuple]:
    """Return an order-independent fingerprint (row count, hash sum) for each non-empty month."""
    row_hash = F.xxhash64(F.to_json(F.struct(*data_schema.names))).cast("decimal(20,0)")
    fingerprints = rows.groupBy(month.cast("string")).agg(
        F.struct(F.count("*"), F.sum(row_hash))
    )
    return dict(fingerprints.collect())


def _find_changed_months(
    published: Versions,
    data_schema: StructType,
    new_fingerprints: dict[str, tuple | None],
) -> list[str]:
    existing = {
        month: version
        for month, version in published.numbers.items()
        if month in new_fingerprints
    }
    old_fingerprints = _compute_fingerprints(
        _read(published, data_schema, existing.items()), data_schema, _partition_month()
    )
    return [
        month
        for month in new_fingerprints
        if month not in existing
        or new_fingerprints[month] != old_fingerprints.get(month)
    ]


def publish_months(
    report: DataFrame, output_dir: str, name: str, date_col: Column
) -> None:
    """Publish a report partitioned by the month of ``date_col``, committing all months atomically.

    A month keeps its current version if the report has no rows for it or its rows are unchanged.
    """
    published = _get_current_versions(report.sparkSession, output_dir, name)
    with short_lived_scratch(report.sparkSession):
        report = materialize(report, "report")
        fingerprints = _compute_fingerprints(
            report, report.schema, truncate_to_month(date_col)
        )
        draft = published.draft(
            _find_changed_months(published, report.schema, fingerprints)
        )
        write_draft(draft, report, date_col)
    draft.switch()


def publish_month(
    report: DataFrame, output_dir: str, name: str, month: date
) -> DataFrame:
    """Publish the entire report, even if empty, as a month's current version and read it back.

    No new version is created if the month's rows are unchanged.
    """
    spark = report.sparkSession
    data_schema = report.schema
    month = month.replace(day=1)
    published = _get_current_versions(spark, output_dir, name)
    months = [month.isoformat()]
    if month.isoformat() in published.numbers:
        report = materialize(report, "report")
        fingerprints = dict.fromkeys(months) | _compute_fingerprints(
            report, data_schema, date_literal(month)
        )
        months = _find_changed_months(published, data_schema, fingerprints)
    draft = published.draft(months)
    for partition, version in draft.numbers.items():
        _csv_writer(report).csv(_folder(published.path, partition, version))
    draft.switch()
    return read_month(spark, output_dir, name, data_schema, month)


def quarantine(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Keep rows that a job could not use under ``<output_dir>/quarantine/<name>``, as Parquet."""
    path = f"{output_dir}/quarantine/{name}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
