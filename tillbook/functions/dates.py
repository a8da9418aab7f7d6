"""Date and time expressions for the formats used in point-of-sale and accounting exports."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.text import as_column, matches
from tillbook.periods import Period

_FIELD_PATTERNS = {
    "d": "[0-9]{1,2}",
    "M": "[0-9]{1,2}",
    "MMM": "[A-Za-z]{3}",
    "yy": "[0-9]{2}",
    "yyyy": "(?!0000)[0-9]{4}",
}
_TWO_DIGIT_YEAR_PIVOT = "69"
_CLOCK_PATTERN = "(?:0?[1-9]|1[0-2]):[0-5][0-9][AaPp][Mm]"


def parse_date(text: Column | str, date_format: str) -> Column:
    """Parse a date strictly, returning null if invalid. Two-digit years 69-99 map to the 1900s.

    The format must have a day (``d``), a month (``M`` or ``MMM``) and a year (``yy`` or ``yyyy``),
    separated by ``/`` or ``-``.
    """
    separator = "/" if "/" in date_format else "-"
    tokens = date_format.split(separator)
    if not set(tokens) <= set(_FIELD_PATTERNS) or sorted(t[0] for t in tokens) != [
        "M",
        "d",
        "y",
    ]:
        raise ValueError(f"unsupported date format {date_format!r}")
    parsed_date = F.try_to_date(text, date_format)
    if "yy" in tokens:
        year = F.split_part(text, F.lit(separator), F.lit(tokens.index("yy") + 1))
        parsed_date = F.add_months(
            parsed_date, (year >= _TWO_DIGIT_YEAR_PIVOT).cast("int") * -1200
        )
    return F.when(
        matches(text, separator.join(_FIELD_PATTERNS[token] for token in tokens)),
        parsed_date,
    )


def parse_till_date(text: Column | str) -> Column:
    """Parse a date like ``parse_date(text, "d/M/yyyy")``, but faster, for use on every bill line."""
    day, year = (F.substring_index(text, "/", count) for count in (1, -1))
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    is_well_formed = matches(
        text, "/".join(_FIELD_PATTERNS[token] for token in ("d", "M", "yyyy"))
    )
    return F.when(is_well_formed, F.concat_ws("-", year, month, day).try_cast("date"))


def parse_stamp(text: Column | str) -> Column:
    """Parse a ``YYYYMMDD`` date, returning null if invalid."""
    iso_date = F.regexp_replace(text, "(....)(..)(..)", "$1-$2-$3")
    return F.when(matches(text, "(?!0000)[0-9]{8}"), iso_date.try_cast("date"))


def is_clock_time(text: Column | str) -> Column:
    """Check whether the text is a 12-hour time such as ``9:05PM``. Null input returns false."""
    return as_column(text).isNotNull() & matches(text, _CLOCK_PATTERN)


def parse_clock_hour(text: Column | str) -> Column:
    """Extract the hour (0-23) from a 12-hour time, returning null if invalid."""
    hour = F.substring_index(text, ":", 1).try_cast("int") % 12
    is_pm = F.substring(text, -2, 1).isin("P", "p")
    return F.when(is_clock_time(text), hour + F.when(is_pm, 12).otherwise(0))


def combine_date_and_time(day: Column | str, text: Column | str) -> Column:
    """Combine a date and a 12-hour time into a ``timestamp_ntz``; null if the time is invalid."""
    minute = F.substring(text, -4, 2).try_cast("int")
    return as_column(day).cast("timestamp_ntz") + F.make_dt_interval(
        hours=parse_clock_hour(text), mins=minute
    )


def truncate_to_month(day: Column | str) -> Column:
    return F.trunc(day, "month")


def truncate_date(day: Column | str, unit: str) -> Column:
    """Truncate a date or timestamp to the start date of its ``day``, ``week`` or ``month``."""
    if unit not in ("day", "week", "month"):
        raise ValueError(f"a span is a day, a week or a month, not {unit!r}")
    return F.to_date(day) if unit == "day" else F.trunc(day, unit)


def month_index(day: Column | str) -> Column:
    """Return a month index from a fixed origin, so that consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day)


def fiscal_year(day: Column | str, first_month: int = 4) -> Column:
    """Return the calendar year in which the date's fiscal year starts."""
    return F.year(day) - (F.month(day) < first_month).cast("int")


def date_literal(day: date) -> Column:
    """Build a date literal from a string, as mistyped years before 1000 break Python date conversion."""
    return F.lit(day.isoformat()).cast("date")


def is_in_period(day: Column | str, period: Period) -> Column:
    return as_column(day).between(date_literal(period.start), date_literal(period.end))


def among(day: Column | str, dates: Iterable[date]) -> Column:
    return as_column(day).isin(*map(date_literal, dates))
