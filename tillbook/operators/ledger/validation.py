"""Resolves names to ids and validates documents before posting.

One invalid row rejects its whole document, because a document with a missing line would post an
incorrect amount. Other documents in the same file are unaffected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import to_cents, to_money, total
from tillbook.operators.ledger.layouts import PURCHASE_KINDS, Accounts
from tillbook.operators.ledger.masters import values_by_name
from tillbook.operators.ledger.segments import (
    HEADER,
    LINE,
    ORPHAN,
    is_header,
    is_line_item,
)
from tillbook.operators.relational import lookup, pick
from tillbook.schemas import POSITION_COLUMNS

DOCUMENT_KEYS = ["source_file", "header_pos"]

# In order of precedence: a document that fails several checks gets the first matching reason.
REJECT_REASONS = (
    "orphan_line",
    "bad_date",
    "unknown_party",
    "unknown_tax_type",
    "unknown_item",
    "bad_slab",
    "bad_amount",
)


def validate_rows(
    segments: DataFrame, masters: DataFrame, accounts: Accounts = Accounts()
) -> DataFrame:
    """Resolve ids for header, line and orphan rows; add ``fault``, an index into ``REJECT_REASONS``.

    ``header`` is only populated on header rows, and ``line`` only on a document's line items.
    """
    rows = segments.filter(F.col("row_kind").isin(HEADER, LINE, ORPHAN))
    return validate_enriched_rows(
        lookup(rows, values_by_name(masters), ["entry_name"]), accounts
    )


def validate_enriched_rows(enriched_rows: DataFrame, accounts: Accounts) -> DataFrame:
    """Like :func:`validate_rows`, for rows that already have the ``values_by_name`` columns."""
    is_purchase = F.col("doc_kind").isin(*PURCHASE_KINDS)
    slab = F.split_part("entry_name", F.lit("_"), F.lit(2))
    resolved = enriched_rows.withColumns(
        {
            "party_id": F.when(is_purchase, F.col("vendor")).otherwise(
                F.col("customer")
            ),
            "tax_type": F.when(F.col("tax_type_by_party"), F.col("tax_type")).otherwise(
                accounts.default_tax_type
            ),
            "item_id": F.when(F.col("is_service"), accounts.service_item_id).otherwise(
                F.col("item")
            ),
            "slab": F.when(
                is_purchase & slab.isin(*map(str, accounts.tax_ids)), slab
            ).cast("int"),
        }
    )
    is_header_row = is_header()
    is_line_row = is_line_item()
    checks = {
        "orphan_line": F.col("row_kind") == ORPHAN,
        "bad_date": is_header_row & F.col("header.doc_date").isNull(),
        "unknown_party": is_header_row & F.col("party_id").isNull(),
        "unknown_tax_type": is_header_row & F.col("tax_type").isNull(),
        "unknown_item": is_line_row & F.col("item_id").isNull(),
        "bad_slab": is_line_row & is_purchase & F.col("slab").isNull(),
        "bad_amount": (is_line_row & F.col("rate").isNull())
        | (is_header_row & F.col("header.adjustment").isNull()),
    }
    fault = F.coalesce(
        *(F.when(checks[reason], rank) for rank, reason in enumerate(REJECT_REASONS))
    )
    return resolved.select(
        *POSITION_COLUMNS,
        "header_pos",
        "layout",
        F.when(
            is_header_row, F.struct("doc_kind", "party_id", "tax_type", "header.*")
        ).alias("header"),
        F.when(is_line_row, F.struct("row_pos", "item_id", "rate", "slab")).alias(
            "line"
        ),
        fault.alias("fault"),
    )


def _rejected_documents(validated: DataFrame) -> DataFrame:
    """Return one row per rejected document or orphan line, with its position as ``owner_pos``."""
    owner_pos = F.coalesce("header_pos", "row_pos").alias("owner_pos")
    return (
        validated.filter(F.col("fault").isNotNull())
        .groupBy("source_file", owner_pos, "layout")
        .agg(F.get(F.lit(list(REJECT_REASONS)), F.min("fault")).alias("reason"))
    )


def rejects(validated: DataFrame) -> DataFrame:
    """Return rejected documents (at their header position) and orphan lines, with the reason."""
    return _rejected_documents(validated).withColumnRenamed("owner_pos", "row_pos")


def headers_with_reasons(validated: DataFrame) -> DataFrame:
    """Return each document's kind and number, plus a ``reason`` if it was rejected."""
    headers = validated.filter(F.col("header").isNotNull()).select(
        *DOCUMENT_KEYS, "header.doc_kind", F.col("header.number").alias("doc_number")
    )
    reasons = _rejected_documents(validated).withColumnRenamed(
        "owner_pos", "header_pos"
    )
    return lookup(headers, reasons.drop("layout"), DOCUMENT_KEYS)


def rejected_rows(validated: DataFrame, raw_rows: DataFrame) -> DataFrame:
    """Return the raw rows of rejected documents and orphan lines so they can be corrected."""
    row_keys = validated.select(
        *POSITION_COLUMNS, F.coalesce("header_pos", "row_pos").alias("owner_pos")
    )
    rejected = lookup(
        row_keys, _rejected_documents(validated), ["source_file", "owner_pos"], "inner"
    )
    return pick(raw_rows, rejected, POSITION_COLUMNS).distinct()


def accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the rows of documents in which every row passed validation."""
    document_rows = validated.filter(F.col("header_pos").isNotNull())
    rejected_keys = (
        document_rows.filter(F.col("fault").isNotNull())
        .select(*DOCUMENT_KEYS)
        .distinct()
    )
    return lookup(document_rows, rejected_keys, DOCUMENT_KEYS, "left_anti")


def filter_by_doc_numbers(validated: DataFrame, doc_numbers: DataFrame) -> DataFrame:
    """Keep all rows of the documents in ``doc_numbers``, given as (number) or (kind, number)."""
    keys = ["doc_kind", "number"][-len(doc_numbers.columns) :]
    headers = validated.select(
        *DOCUMENT_KEYS, *(F.col("header")[key].alias(key) for key in keys)
    ).dropna()
    matched_headers = lookup(
        headers, doc_numbers.toDF(*keys).distinct(), keys, "left_semi"
    )
    return lookup(validated, matched_headers.drop(*keys), DOCUMENT_KEYS, "left_semi")


def document_totals(validated: DataFrame) -> DataFrame:
    """Return each accepted document's line count and total, without collecting its lines."""
    documents = (
        validated.filter(F.col("header_pos").isNotNull())
        .groupBy("header_pos", "source_file")
        .agg(
            F.max("header").alias("header"),
            F.min("fault").alias("fault"),
            F.count("line").alias("n_lines"),
            total(to_cents("line.rate")).alias("cents"),
        )
    )
    return documents.filter(F.col("fault").isNull()).select(
        *DOCUMENT_KEYS,
        "header.doc_kind",
        F.col("header.number").alias("doc_number"),
        "header.doc_date",
        "header.party_id",
        "header.reference",
        "n_lines",
        to_money(F.col("cents") + to_cents("header.adjustment")).alias("total"),
    )
