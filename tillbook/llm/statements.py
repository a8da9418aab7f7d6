"""Load the SQL for reports that can be expressed as plain DuckDB queries on the input tables."""

from __future__ import annotations

from pathlib import Path


def read_report_sql(report_name: str) -> str:
    return Path(__file__).with_name(f"{report_name}.sql").read_text(encoding="utf-8")
