"""String helpers and strict parsers. Values not exactly in the expected format parse to null."""

from __future__ import annotations

import operator
import string
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schemas import MONEY

BYTE_ORDER_MARK = "\ufeff"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text, including any trailing newline, matches the regex."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def is_filled(text: Column | str) -> Column:
    """Check that the text is neither null nor empty. Whitespace counts as non-empty."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def blank_to_null(text: Column | str) -> Column:
    text = as_column(text)
    return F.when(text != "", text)


def parse_digits(text: Column | str) -> Column:
    """Parse up to 18 ASCII digits as an integer.

    A cast also accepts signs and padding, which can only occur at the ends. Checking just the first
    and last characters is several times faster than a regex, and this runs on every bill line.
    """
    text = as_column(text)
    has_digit_ends = (
        (text >= "0") & (text < ":") & F.substring(text, -1, 1).between("0", "9")
    )
    return F.when(has_digit_ends & (F.octet_length(text) <= 18), text.try_cast("long"))


def parse_number(text: Column | str) -> Column:
    """Parse an optionally negative amount with up to 14 integer digits and two decimal places."""
    return F.when(
        matches(text, r"-?[0-9]{1,14}(?:\.[0-9]{1,2})?"),
        as_column(text).try_cast(MONEY),
    )


def sum_blank_as_zero(cells: Iterable[Column | str]) -> Column:
    """Sum string amounts row-wise. Blanks count as zero; any invalid value makes the sum null."""
    amounts = (
        F.when(is_filled(cell), parse_number(cell)).otherwise(0) for cell in cells
    )
    return reduce(operator.add, amounts, F.lit(0)).cast(MONEY)


def contains_any(text: Column | str, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any substring (case-sensitive). Null input returns false."""
    text = as_column(text)
    return text.isNotNull() & any_of(
        text.contains(substring) for substring in substrings
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z only, so that non-ASCII characters never map to ASCII letters."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def strip_byte_order_marks(text: Column | str) -> Column:
    return F.ltrim(text, F.lit(BYTE_ORDER_MARK))


def first_folder(path: Column | str) -> Column:
    """Return the top-level directory of a relative path, or null for a bare filename."""
    path = as_column(path)
    return F.when(path.contains("/"), F.substring_index(path, "/", 1))


def file_stem(path: Column | str) -> Column:
    """Return the filename without its directory or final extension."""
    return F.regexp_replace(F.substring_index(path, "/", -1), r"\.[^.]*\z", "")


def strip_trailing_carriage_return(line: Column | str) -> Column:
    """Remove the trailing carriage return left by splitting CRLF text on line feeds."""
    line = as_column(line)
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def unescape_path(path: Column | str) -> Column:
    """Decode percent-encoding such as ``%20``. Unlike form decoding, this preserves plus signs."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
