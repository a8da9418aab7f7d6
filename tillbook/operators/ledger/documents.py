"""Nested document payloads for the accounting service, and flattened views of them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, IntegerType

from tillbook.functions.measures import null_to_zero
from tillbook.operators.ledger.layouts import (
    BILL,
    CREDIT_NOTE,
    INVOICE,
    VENDOR_CREDIT,
    Accounts,
)
from tillbook.operators.ledger.validation import DOCUMENT_KEYS, accepted_rows
from tillbook.schemas import DATE, LONG, MONEY, TEXT, make_schema

_COMMON_FIELDS = (*DOCUMENT_KEYS, "doc_kind", "doc_date")
HEADER_FIELDS = {
    INVOICE: (
        "customer_id",
        "invoice_number",
        "source_of_supply",
        "adjustment",
        "is_inclusive_tax",
    ),
    BILL: (
        "vendor_id",
        "supplier_name",
        "bill_number",
        "source_of_supply",
        "destination_of_supply",
        "adjustment",
    ),
    CREDIT_NOTE: (
        "customer_id",
        "creditnote_number",
        "is_draft",
        "is_inclusive_tax",
        "reference_number",
        "adjustment",
        "reference_invoice_type",
        "gst_reason",
        "adjustment_description",
    ),
    VENDOR_CREDIT: (
        "vendor_id",
        "vendor_credit_number",
        "tax_override",
        "gst_no",
        "is_inclusive_tax",
        "reference_invoice_type",
        "reference_number",
    ),
}
LINE_FIELDS = {
    INVOICE: ("item_id", "rate", "quantity"),
    BILL: ("item_id", "rate", "quantity", "tax_id", "itc_eligibility", "account_id"),
    CREDIT_NOTE: ("item_id", "rate", "quantity"),
    VENDOR_CREDIT: ("item_id", "rate", "quantity", "tax_id", "itc_eligibility"),
}
_PARTY_FIELDS = ("customer_id", "vendor_id")
NUMBER_FIELDS = (
    "invoice_number",
    "bill_number",
    "creditnote_number",
    "vendor_credit_number",
)

# Maps stored field names to API names. None drops source metadata that the service does not need.
API_FIELD_RENAMES = {
    "source_file": None,
    "header_pos": None,
    "doc_kind": None,
    "doc_date": "date",
}

# Unlisted fields are strings. That includes IDs, which would lose precision as doubles.
_FIELD_TYPES = {
    "header_pos": LONG,
    "doc_date": DATE,
    "adjustment": MONEY,
    "rate": MONEY,
    "item_order": IntegerType(),
    "quantity": IntegerType(),
    "is_inclusive_tax": BooleanType(),
    "is_draft": BooleanType(),
    "tax_override": BooleanType(),
}


def _resolve_field_types(*field_groups: tuple[str, ...]) -> dict[str, DataType]:
    return {
        name: _FIELD_TYPES.get(name, TEXT) for group in field_groups for name in group
    }


# Superset schema for reading any document kind; fields specific to other kinds are null.
DOCUMENT_SCHEMA = make_schema(
    **_resolve_field_types(_COMMON_FIELDS, *HEADER_FIELDS.values()),
    line_items=ArrayType(
        make_schema(**_resolve_field_types(("item_order",), *LINE_FIELDS.values()))
    ),
)


def _header_values(accounts: Accounts) -> dict[str, Column]:
    header = F.col("header")
    return {
        **{name: F.col(name) for name in DOCUMENT_KEYS},
        **{name: header[name] for name in ("doc_kind", "doc_date", "adjustment")},
        **dict.fromkeys(_PARTY_FIELDS, header["party_id"]),
        **dict.fromkeys(NUMBER_FIELDS, header["number"]),
        "supplier_name": header["supplier"],
        "reference_number": header["reference"],
        "gst_no": header["reference"],
        "reference_invoice_type": header["tax_type"],
        "source_of_supply": F.lit(accounts.place_of_supply),
        "destination_of_supply": F.lit(accounts.place_of_supply),
        "is_inclusive_tax": F.lit(False),
        "is_draft": F.lit(False),
        "tax_override": F.lit(False),
        "gst_reason": F.lit("sales_return"),
        "adjustment_description": F.lit("adjustment"),
    }


def _line_items(doc_kind: str, accounts: Accounts) -> Column:
    tax_ids = F.create_map(
        *(F.lit(part) for pair in accounts.tax_ids.items() for part in pair)
    )

    def build_line_item(line: Column, index: Column) -> Column:
        values = {
            "item_id": line["item_id"],
            "rate": line["rate"],
            "quantity": F.lit(1),
            "tax_id": tax_ids[line["slab"]],
            "itc_eligibility": F.lit("eligible"),
            "account_id": F.lit(accounts.purchase_account_id),
        }
        fields = (values[name].alias(name) for name in LINE_FIELDS[doc_kind])
        return F.struct((index + 1).alias("item_order"), *fields)

    return F.transform("lines", build_line_item)


def assemble_documents(validated_rows: DataFrame) -> DataFrame:
    """Return one row per accepted document, with its ``header`` and ordered ``lines``.

    The service takes each document in a single request, so its lines must be collected in one task.
    Orphan lines and rows of rejected documents are filtered out before the aggregation.
    """
    return (
        accepted_rows(validated_rows)
        .groupBy("header_pos", "source_file")
        .agg(
            F.max("header").alias("header"),
            F.sort_array(F.collect_list("line")).alias("lines"),
        )
    )


def json_body(
    accounts: Accounts, field_renames: Mapping[str, str | None] | None = None
) -> Column:
    """Serialize an assembled document to JSON, using the fields defined for its kind.

    ``field_renames`` maps header fields to output names; fields mapped to ``None`` are dropped.
    """
    values = _header_values(accounts)
    bodies = []
    for doc_kind, kind_fields in HEADER_FIELDS.items():
        output_names = {
            name: (field_renames or {}).get(name, name)
            for name in (*_COMMON_FIELDS, *kind_fields)
        }
        fields = [
            values[name].alias(output_name)
            for name, output_name in output_names.items()
            if output_name
        ]
        document = F.struct(
            *fields, _line_items(doc_kind, accounts).alias("line_items")
        )
        document_json = F.to_json(document, {"ignoreNullFields": "false"})
        bodies.append(F.when(values["doc_kind"] == doc_kind, document_json))
    return F.coalesce(*bodies).alias("body")


def document_bodies(
    validated_rows: DataFrame,
    accounts: Accounts = Accounts(),
    field_renames: Mapping[str, str | None] | None = None,
) -> DataFrame:
    """Return each accepted document's source position, kind, number and :func:`json_body`."""
    metadata_columns = "header.doc_kind", F.col("header.number").alias("doc_number")
    return assemble_documents(validated_rows).select(
        *DOCUMENT_KEYS, *metadata_columns, json_body(accounts, field_renames)
    )


def document_lines(documents: DataFrame, doc_kind: str) -> DataFrame:
    """Explode documents of one kind to one row per line; an empty document gets ``item_order`` 0."""
    line = F.col("line")
    return (
        documents.filter(F.col("doc_kind") == doc_kind)
        .withColumn("line", F.explode_outer("line_items"))
        .select(
            *DOCUMENT_KEYS,
            null_to_zero(line["item_order"]).alias("item_order"),
            "doc_date",
            *HEADER_FIELDS[doc_kind],
            *(line[name].alias(name) for name in LINE_FIELDS[doc_kind]),
        )
    )


def document_summaries(documents: DataFrame) -> DataFrame:
    """Return the number, party, line count and total of each nested document, of any kind."""
    total = F.aggregate(
        "line_items",
        null_to_zero("adjustment"),
        lambda acc, line: (acc + line["rate"]).cast(MONEY),
    )
    return documents.select(
        *DOCUMENT_KEYS,
        "doc_kind",
        F.coalesce(*NUMBER_FIELDS).alias("doc_number"),
        "doc_date",
        F.coalesce(*_PARTY_FIELDS).alias("party_id"),
        F.size("line_items").cast("long").alias("n_lines"),
        total.alias("total"),
    )
