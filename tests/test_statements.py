"""Check that every job with a reference SQL statement matches its output on all input datasets."""

from __future__ import annotations

from tests.helpers import assert_same_rows, connect_duckdb, parametrize_jobs
from tillbook.catalog import JOBS
from tillbook.plans.statements import has_statement, build_statement

SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def to_spark_type(sql_type: str) -> str:
    if sql_type.endswith("[]"):
        return f"array<{to_spark_type(sql_type[:-2])}>"
    return SPARK_TYPES.get(sql_type, sql_type)


@parametrize_jobs(*(job for name, job in JOBS.items() if has_statement(name)))
def test_job_matches_reference_sql(job, result, data, no_data):
    expected = connect_duckdb(data).execute(build_statement(job.__name__))
    assert result.dtypes == [
        (col[0], to_spark_type(str(col[1]).lower())) for col in expected.description
    ]
    assert_same_rows(result.rows, expected.fetchall())
    assert result.rows or data == no_data
