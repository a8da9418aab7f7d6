"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.plans.statements import build_statement
from tillbook.schemas import TABLE_SCHEMAS


class JobResult(NamedTuple):
    dtypes: list[tuple[str, str]]
    rows: list[Row]

    def to_pandas(self) -> pd.DataFrame:
        return pd.DataFrame(self.rows, columns=[name for name, _ in self.dtypes])


def parametrize_jobs(*jobs, on=("sample_data", "odd_data", "no_data")):
    """Parametrize a test over jobs and datasets, enabling the ``result`` and ``data`` fixtures."""
    return pytest.mark.parametrize(
        "job, tables", [(job, tables) for job in jobs for tables in on]
    )


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an input table. Missing values are null, and ``row_pos`` defaults to the row number."""
    records = [
        {"source_file": "export.csv", "row_pos": n} | row
        for n, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[name]))


def make_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_bill_line(**overrides) -> dict:
    """Build a valid raw bill line or header with the given field overrides."""
    row = {
        "alternatestorecode": "7",
        "storecode": 70,
        "storename": "Main Road",
        "billdate": "10/05/2023",
        "billtime": "10:00AM",
        "billseries": "SC",
        "billnumber": "1",
        "salesmanname": "Ana",
        "customercode": 5,
        "newcustomertype": "NEW",
        "productcode": 100,
        "productname": "Soap",
        "department": "CARE",
        "quantity": 1,
        "amount": 10,
    } | overrides
    decimal_cols = ("quantity", "amount", "basevalue", "costofsale")
    return row | {
        name: Decimal(str(row[name]))
        for name in decimal_cols
        if row.get(name) is not None
    }


def connect_duckdb(data_dir: str, **overrides: list[dict]) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB over ``data_dir``, optionally overriding tables with given rows."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        if name in overrides:
            connection.register(name, make_arrow_table(name, overrides[name]))
        else:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
    return connection


def run_reference_sql(
    data_dir: str, name: str, query: str = "FROM result", **overrides
) -> list[tuple]:
    """Run ``query`` in DuckDB with the named SQL statement available as the ``result`` CTE."""
    connection = connect_duckdb(data_dir, **overrides)
    return connection.execute(
        f"WITH result AS ({build_statement(name)}) {query}"
    ).fetchall()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (cell is not None, cell)
            for cell in row
            if not isinstance(cell, (float, list))
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert the rows are equal as multisets, with a relative tolerance for floats only."""
    actual_rows = (
        values(actual) if isinstance(actual, DataFrame) else _sort_rows(actual)
    )
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == tuple(
            pytest.approx(c, rel=1e-9) if type(c) is float else c for c in expected_row
        )
    assert len(actual_rows) == len(expected_rows)


def files_under(directory: Path, pattern: str = "part-*") -> set[Path]:
    return set(directory.rglob(pattern))


def edit_distance(source: str, target: str) -> int:
    prev_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        curr_row = [i]
        for j, target_char in enumerate(target):
            substitution_cost = prev_row[j] + (source_char != target_char)
            curr_row.append(
                min(curr_row[-1] + 1, prev_row[j + 1] + 1, substitution_cost)
            )
        prev_row = curr_row
    return prev_row[-1]
