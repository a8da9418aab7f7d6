"""Date parsing for the till exports, which is the most expensive part of reading them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.functions.dates import parse_till_date
from tillbook.operators.relational import parse_or_drop


def parse_and_filter_dates(df: DataFrame, date_col: str) -> DataFrame:
    """Parse a day/month/year string column and drop rows with an invalid date."""
    return parse_or_drop(df, **{date_col: parse_till_date(date_col)})
