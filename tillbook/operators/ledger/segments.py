"""Parse ledger export rows according to their layouts and assign each line to its parent header.

All layouts share one query plan: each row looks up its layout's cell positions in a literal map.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import parse_date
from tillbook.functions.text import (
    any_of,
    blank_to_null,
    first_folder,
    is_filled,
    parse_number,
    strip_byte_order_marks,
    sum_blank_as_zero,
)
from tillbook.operators.ledger.layouts import (
    DATE_CELL,
    FOOTER_NAME,
    INVOICE,
    LAYOUTS,
    NAME_CELL,
    PURCHASE_KINDS,
    Layout,
)
from tillbook.operators.running import (
    BLOCK_ROWS,
    add_running_aggs_by_position,
    running_max,
    running_min,
    running_sum,
)
from tillbook.schemas import POSITION_COLUMNS
from tillbook.workspace import materialize

CAPTION = "caption"
BLANK = "blank"
FOOTER = "footer"
HEADER, ORPHAN, LINE = "header", "orphan", "line"

_LAYOUT_MAP_TYPE = (
    "map<string, struct<kind: string, marker: int, number: int, rate: int, "
    "adjustments: array<int>, date_format: string, caption: boolean, service_rate: int, "
    "reference: int, supplier: int, tax_type_by_party: boolean, byte_order_marks: boolean>>"
)


def is_header() -> Column:
    return F.col("row_kind") == HEADER


def is_line_item() -> Column:
    """Return true for line items, including service ledger headers, which are also line items."""
    return (F.col("row_kind") == LINE) | (is_header() & F.col("is_service"))


def party_kind() -> Column:
    return F.when(F.col("doc_kind").isin(*PURCHASE_KINDS), "vendor").otherwise(
        "customer"
    )


def invoice_number(raw_number: Column | str) -> Column:
    """Normalize an invoice number for the accounting service by replacing underscores with hyphens."""
    return F.replace(raw_number, F.lit("_"), F.lit("-"))


def filter_by_layouts(rows: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    return rows.filter(
        any_of(F.col("source_file").startswith(f"{layout.name}/") for layout in layouts)
    )


def _cell(position: Column | str | int) -> Column:
    return F.get("cells", position)


def _kind_by_content() -> Column:
    return (
        F.when(~is_filled("entry_name") & (F.concat_ws("", "cells") == ""), BLANK)
        .when(F.col("spec.marker").isNull() | (_cell("spec.marker") != ""), HEADER)
        .when(F.col("entry_name") == FOOTER_NAME, FOOTER)
        .otherwise(LINE)
    )


def _header_fields(
    layouts: Sequence[Layout], adjustment_columns: Iterable[str]
) -> Column:
    parsed_dates = [
        F.when(
            F.col("spec.date_format") == date_format,
            parse_date("date_text", date_format),
        )
        for date_format in sorted({layout.date_format for layout in layouts})
    ]
    is_invoice = F.col("spec.kind") == INVOICE
    return F.struct(
        F.coalesce(*parsed_dates).alias("doc_date"),
        F.when(is_invoice, invoice_number("number"))
        .otherwise(F.col("number"))
        .alias("number"),
        sum_blank_as_zero(adjustment_columns).alias("adjustment"),
        blank_to_null(_cell("spec.supplier")).alias("supplier"),
        blank_to_null(_cell("spec.reference")).alias("reference"),
    )


def _read_fields(rows: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Parse and project only the required cells, to avoid shuffling wide rows.

    Cells are extracted into columns before parsing. Each parser references its input several times,
    and inlining the cell lookup at every reference would make the generated code too large to compile.
    """
    layout_specs = F.from_json(
        F.lit(json.dumps({layout.name: asdict(layout) for layout in layouts})),
        _LAYOUT_MAP_TYPE,
    )
    date_without_bom = F.when(
        F.col("spec.byte_order_marks"), strip_byte_order_marks(_cell(DATE_CELL))
    )
    rate_position = F.when(is_header(), F.col("spec.service_rate")).otherwise(
        F.col("spec.rate")
    )
    adjustment_columns = {
        f"adjustment_{i}": _cell(F.get("spec.adjustments", i))
        for i in range(max(len(layout.adjustments) for layout in layouts))
    }
    text_columns = {
        "date_text": date_without_bom.otherwise(_cell(DATE_CELL)),
        "number": blank_to_null(_cell("spec.number")),
        "rate_text": _cell(rate_position),
    }
    return (
        filter_by_layouts(rows, layouts)
        .withColumns(
            {"layout": first_folder("source_file"), "entry_name": _cell(NAME_CELL)}
        )
        .withColumn("spec", layout_specs[F.col("layout")])
        .withColumn("row_kind", _kind_by_content())
        .withColumns(text_columns | adjustment_columns)
        .select(
            *POSITION_COLUMNS,
            "layout",
            "row_kind",
            F.col("spec.kind").alias("doc_kind"),
            F.col("spec.caption").alias("has_caption"),
            F.col("spec.service_rate").isNotNull().alias("is_service"),
            "spec.tax_type_by_party",
            blank_to_null("entry_name").alias("entry_name"),
            parse_number("rate_text").alias("rate"),
            F.when(is_header(), _header_fields(layouts, adjustment_columns)).alias(
                "header"
            ),
        )
    )


def segment(
    rows: DataFrame, layouts: Sequence[Layout] = LAYOUTS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return every row of the given layouts with its parsed fields, ``row_kind`` and ``header_pos``.

    A line belongs to the nearest preceding header in its file, and is an orphan if there is none.
    Captions, blank rows and footers neither belong to a document nor terminate one. Files are
    processed in blocks, so a very large file is distributed across many tasks.
    """
    with_running_aggs = add_running_aggs_by_position(
        _read_fields(rows, layouts),
        ["source_file"],
        "row_pos",
        {
            "first_pos": running_min("row_pos"),
            "header_pos": running_max(F.when(is_header(), F.col("row_pos"))),
            "lines_so_far": running_sum((F.col("row_kind") == LINE).cast("long")),
        },
        block_rows=block_rows,
    )
    # A caption has a non-empty marker cell like a header, but lines must not be assigned to it.
    caption_pos = F.when(F.col("has_caption"), F.col("first_pos"))
    has_no_header = F.col("header_pos").isNull() | F.col("header_pos").eqNullSafe(
        caption_pos
    )
    row_kind = (
        F.when(F.col("row_pos") == caption_pos, CAPTION)
        .when((F.col("row_kind") == LINE) & has_no_header, ORPHAN)
        .otherwise(F.col("row_kind"))
    )
    return (
        with_running_aggs.withColumn("row_kind", row_kind)
        .withColumn(
            "header_pos",
            F.when(F.col("row_kind").isin(HEADER, LINE), F.col("header_pos")),
        )
        .drop("first_pos", "has_caption")
    )


def number_lines(segments: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return each row's kind and header position, with a 1-based ``item_order`` per document.

    A line's number is the file's running line count minus the count at its header, so even a very
    large document is distributed across many tasks.
    """
    base_columns = [*POSITION_COLUMNS, "layout", "row_kind", "header_pos"]
    line_counts = materialize(
        segments.select(*base_columns, "is_service", "lines_so_far"), "segments"
    )
    count_at_header = running_max(F.when(is_header(), F.col("lines_so_far")))
    with_offsets = add_running_aggs_by_position(
        line_counts,
        ["source_file"],
        "row_pos",
        {"lines_before": count_at_header},
        block_rows=block_rows,
    )
    item_order = (
        F.col("lines_so_far") - F.col("lines_before") + F.col("is_service").cast("int")
    )
    return with_offsets.select(
        *base_columns,
        F.when(is_line_item(), item_order.cast("int")).alias("item_order"),
    )
