"""Reporting periods. All dates are passed as arguments; nothing here reads the system clock."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import MAXYEAR, MINYEAR, date, timedelta

# Locale-independent English month names. File names and ledger dates use the first three letters.
_MONTHS = "January February March April May June July August September October November December"
MONTH_NAMES = tuple(name[:3] for name in _MONTHS.split())

ONE_DAY = timedelta(days=1)


def month_start(day: date, offset: int = 0) -> date:
    """Return the first day of the month that is ``offset`` months after the month of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)


def month_end(day: date) -> date:
    return day.replace(day=31) if day.month == 12 else month_start(day, 1) - ONE_DAY


def expand_months(
    months: Iterable[date], before: int = 0, after: int = 0
) -> list[date]:
    """Pad each month with ``before`` earlier and ``after`` later months, within ``date`` limits."""
    min_index = MINYEAR * 12 + 1
    max_index = MAXYEAR * 12 + 12
    return sorted(
        {
            month_start(month, offset)
            for month in months
            for offset in range(-before, after + 1)
            if min_index <= month.year * 12 + month.month + offset <= max_index
        }
    )


def report_month(run_date: date) -> date:
    """Return the month of the day before ``run_date``, since exports end on that day."""
    return month_start(run_date - ONE_DAY)


def history_months(run_date: date, num_months: int = 3) -> list[date]:
    """Return the closed lookback months, ending two months before the day after ``run_date``."""
    return [
        month_start(run_date + ONE_DAY, -offset)
        for offset in range(num_months + 1, 1, -1)
    ]


def month_label(month: date) -> str:
    """Return the lowercase month name used in column names, such as ``april``."""
    return _MONTHS.split()[month.month - 1].lower()


def detail_export_name(month: date) -> str:
    """Return the file name of the till export containing a month's bill lines."""
    return f"WS_{MONTH_NAMES[month.month - 1]}_{month.year:04d}_Detail.csv"


@dataclass(frozen=True)
class Period:
    """A date range, inclusive of both ends."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before its start on {self.start}"
            )

    @classmethod
    def months_until(cls, end_month: date, num_months: int = 1) -> Period:
        """Return a period of ``num_months`` full calendar months, ending with ``end_month``."""
        return cls(month_start(end_month, 1 - num_months), month_end(end_month))

    @property
    def months(self) -> list[date]:
        """The first day of each month that overlaps the period, oldest first."""
        month_diff = (
            (self.end.year - self.start.year) * 12 + self.end.month - self.start.month
        )
        return [month_start(self.start, offset) for offset in range(month_diff + 1)]
