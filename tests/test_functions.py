"""Tests for column expressions on edge-case inputs."""

from __future__ import annotations

import csv
import itertools
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillbook.functions import dates, retail, text
from tillbook.functions.csv import split_cells
from tillbook.functions.measures import positive_count_and_mean, sum_money
from tillbook.periods import Period, history_months, expand_months, report_month
from tillbook.rules import StoreRules


@pytest.fixture
def check(spark):
    def assert_outputs(function, expected: dict) -> None:
        input_df = spark.createDataFrame(pa.table({"given": list(expected)}))
        assert (
            dict(input_df.select("given", function(F.col("given"))).collect())
            == expected
        )

    return assert_outputs


def test_parse_digits_accepts_only_ascii_digits(check):
    invalid = [None, "", " 7", "7 ", "7\n", "7\x7f", "+7", "-7", "7.0", "7e1"]
    invalid += ["1 2", "7L", "٧", "9" * 19]
    check(
        text.parse_digits,
        {"007": 7, "0": 0, "9" * 18: 10**18 - 1} | dict.fromkeys(invalid),
    )


def test_parse_number_accepts_at_most_two_decimals(check):
    invalid = [
        "",
        "1.",
        ".5",
        "1.234",
        "+1",
        "1,000",
        "1e2",
        " 1",
        "1\n",
        "NaN",
        "1" * 15,
    ]
    valid = {"-0.5": Decimal("-0.50"), "12": Decimal(12), "9" * 14: Decimal("9" * 14)}
    check(text.parse_number, valid | dict.fromkeys(invalid))


def test_sum_treats_blanks_as_zero_and_returns_null_for_invalid_cells(check):
    def add_one(cell):
        return text.sum_blank_as_zero([cell, F.lit("1")])

    check(add_one, {None: 1, "": 1, "-0.25": Decimal("0.75"), " ": None, "n/a": None})


def test_store_number_applies_aliases_and_exclusions(check):
    check(retail.store_number, {"HO": 1, "07": 7, "MKWS": None, "ho": None, "": None})
    custom_rules = StoreRules(aliases={"WEB": 900}, excluded=("7",))
    check(
        lambda code: retail.store_number(code, custom_rules),
        {"WEB": 900, "7": None, "HO": None},
    )


@pytest.mark.parametrize(
    "parse", [dates.parse_till_date, lambda c: dates.parse_date(c, "d/M/yyyy")]
)
def test_parses_till_dates(check, parse):
    invalid = [
        "29/02/2023",
        "0/1/2023",
        "1/13/2023",
        "1/1/0000",
        "1/1/23",
        "1/1/2023 ",
        "2023-01-01",
    ]
    valid = {"1/5/2023": date(2023, 5, 1), "29/02/2024": date(2024, 2, 29)}
    check(parse, valid | {"2/1/0001": date(1, 1, 2)} | dict.fromkeys(invalid))


def test_two_digit_years_pivot_at_69(check):
    expected = {
        "31-Dec-68": date(2068, 12, 31),
        "1-JAN-69": date(1969, 1, 1),
        "29-feb-96": date(1996, 2, 29),
        "29-Feb-00": date(2000, 2, 29),
        "1-June-23": None,
        "31-Apr-23": None,
    }
    check(lambda c: dates.parse_date(c, "d-MMM-yy"), expected)
    check(
        lambda c: dates.parse_date(c, "M/d/yy"),
        {"6/13/23": date(2023, 6, 13), "13/6/23": None},
    )


def test_unsupported_date_format_raises():
    with pytest.raises(ValueError, match="unsupported"):
        dates.parse_date("day", "dd.MM.yyyy")


def test_parse_stamp_accepts_only_valid_dates(check):
    check(
        dates.parse_stamp,
        {"20230601": date(2023, 6, 1), "20230231": None, "2023061": None},
    )


def test_clock_times_map_to_hour_buckets(check):
    def to_hour_bucket(time):
        return retail.hour_bucket_label(
            retail.hour_bucket_order(dates.parse_clock_hour(time))
        )

    valid = {
        "12:05AM": "Before 8",
        "7:59am": "Before 8",
        "08:00AM": "8-9 hr",
        "12:00PM": "12-13 hr",
        "10:59pM": "22-23 hr",
        "11:00PM": "After 23",
    }
    check(
        to_hour_bucket,
        valid | dict.fromkeys(["00:10AM", "13:00PM", "9:60AM", "9:05 PM", "21:05"]),
    )


def test_combine_date_and_time_ignores_dst_gap(check):
    def combine_with_dst_date(time):
        return dates.combine_date_and_time(F.lit(date(2023, 3, 12)), time)

    check(combine_with_dst_date, {"2:30AM": datetime(2023, 3, 12, 2, 30), "2:30": None})


def test_fiscal_year_starts_in_april(check):
    check(dates.fiscal_year, {date(2023, 3, 31): 2022, date(2023, 4, 1): 2023})


def test_extracts_file_stem_and_first_folder(check):
    check(text.file_stem, {"a.b/Credits v1.0.csv": "Credits v1.0", "plain": "plain"})
    check(text.first_folder, {"site/dump/x.zip": "site", "x.zip": None})


def test_split_cells_matches_csv_module_on_all_short_lines(check):
    lines = [
        "".join(p)
        for size in range(1, 7)
        for p in itertools.product('a," ', repeat=size)
    ]
    check(split_cells, {line: next(csv.reader([line])) for line in lines})


def test_split_cells_handles_very_long_quoted_cell(check):
    check(split_cells, {'1,"' + 'x,""' * 100_000 + '"': ["1", 'x,"' * 100_000]})


def test_sum_money_is_exact_at_max_precision(spark):
    amounts = [Decimal("9999999999999999.98"), Decimal("0.01"), None]
    df = spark.createDataFrame(amounts, "decimal(18,2)")
    sums = df.agg(sum_money("value"), sum_money("value", F.lit(False))).first()
    assert sums == (Decimal("9999999999999999.99"), 0)


def test_positive_count_and_mean_ignores_null_and_non_positive_values(spark):
    df = spark.createDataFrame(
        [(3, None, 4), (None, 0, -1), (1, 1, 3)], "a long, b long, c long"
    )
    stats = df.select(*positive_count_and_mean(["a", "b", "c"])).collect()
    assert stats == [(2, Decimal("3.50")), (0, None), (3, Decimal("1.67"))]


def test_report_month_uses_previous_day_and_history_months_uses_next_day():
    assert report_month(date(2023, 1, 1)) == date(2022, 12, 1)
    assert history_months(date(2023, 6, 1)) == [
        date(2023, month, 1) for month in (2, 3, 4)
    ]
    assert history_months(date(2023, 6, 30)) == [
        date(2023, month, 1) for month in (3, 4, 5)
    ]


def test_period_bounds_and_month_expansion():
    winter = Period.months_until(date(2024, 2, 10), 3)
    assert winter == Period(date(2023, 12, 1), date(2024, 2, 29))
    assert winter.months == expand_months([date(2024, 1, 1)], before=1, after=1)
    assert expand_months([date(1, 1, 1)], before=3) == [date(1, 1, 1)]
    with pytest.raises(ValueError, match="before its start"):
        Period(date(2023, 2, 1), date(2023, 1, 1))
