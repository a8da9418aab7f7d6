"""Parse and format CSV lines whose number of cells is not known in advance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.text import as_column, blank_to_null

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_QUOTED_START = rf'\A"({_QUOTED_TEXT})"?'
_COMMA_AND_CELL = f',((?:"{_QUOTED_TEXT}"?)?[^,]*+)'
_UNCLOSED_QUOTE = rf'\A(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z'


def _unquote(cell: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(cell, _QUOTED_START, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_replace(cell, _QUOTED_START, "")
    return F.when(cell.startswith('"'), F.concat(unescaped, suffix)).otherwise(cell)


def split_cells(line: Column | str) -> Column:
    """Split a line into unquoted, untrimmed cells. Lines without quotes use a plain comma split."""
    line = as_column(line)
    cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_COMMA_AND_CELL))
    return F.when(line.contains('"'), F.transform(cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def ends_in_quotes(line: Column | str) -> Column:
    """Check whether the first line of a record ends inside an unclosed quoted cell."""
    return as_column(line).contains('"') & as_column(line).rlike(_UNCLOSED_QUOTE)


def cell_at(cells: Column | str, index: Column | int) -> Column:
    """Return the cell at a zero-based index; null if empty, out of bounds or the index is null."""
    return blank_to_null(F.get(cells, index))


def as_cell(value: Column | str) -> Column:
    """Format a value as a CSV cell, quoting empty strings and special characters. Null is blank."""
    text = as_column(value).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[",\r\n]|\A\z'), quoted).otherwise(
        F.coalesce(text, F.lit(""))
    )


def to_csv_cells(values: Column | str, width: int) -> Column:
    """Serialize an array as CSV text, padding it with empty cells up to ``width``."""
    padding = F.repeat(F.lit(","), width - F.greatest(F.size(values), F.lit(1)))
    return F.concat(F.array_join(F.transform(values, as_cell), ","), padding)
