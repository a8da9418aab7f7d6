"""Control reports and summaries of ledger documents, for the accountant approving a posting run.

``documents`` is the output of ``validation.document_totals``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import truncate_to_month
from tillbook.functions.measures import total, sum_money
from tillbook.functions.text import any_of
from tillbook.operators.ledger.layouts import (
    BILL,
    CREDIT_KINDS,
    CREDIT_NOTE,
    INVOICE,
    VENDOR_CREDIT,
)
from tillbook.operators.ledger.segments import (
    FOOTER,
    ORPHAN,
    invoice_number,
    is_header,
    is_line_item,
    party_kind,
)
from tillbook.operators.ledger.validation import DOCUMENT_KEYS
from tillbook.operators.relational import as_of_join, first_per_key, lookup
from tillbook.schemas import MONEY
from tillbook.workspace import materialize


def control_totals(segments: DataFrame) -> DataFrame:
    """Count rows, documents and lines per file, and compare the line total with the last footer."""
    row_kind = F.col("row_kind")
    is_line = is_line_item()
    file_totals = segments.groupBy("source_file").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_header()).alias("n_documents"),
        F.count_if(is_line).alias("n_lines"),
        F.count_if(row_kind == ORPHAN).alias("n_orphans"),
        F.count_if(is_line & F.col("rate").isNull()).alias("n_bad_rates"),
        sum_money("rate", is_line).alias("line_total"),
        F.max_by("rate", F.when(row_kind == FOOTER, F.col("row_pos"))).alias(
            "printed_total"
        ),
    )
    difference = F.col("printed_total") - F.col("line_total")
    return file_totals.withColumn("difference", difference.cast(MONEY))


def duplicate_documents(documents: DataFrame) -> DataFrame:
    """Find duplicate document numbers per kind and party, and flag duplicates that conflict."""
    has_conflict = any_of(
        F.min(name) != F.max(name) for name in ("doc_date", "n_lines", "total")
    )
    first_occurrence = F.min(F.struct(*DOCUMENT_KEYS))
    return (
        documents.filter(F.col("doc_number").isNotNull())
        .groupBy("doc_kind", "party_id", "doc_number")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("source_file").alias("n_files"),
            first_occurrence["source_file"].alias("first_file"),
            first_occurrence["header_pos"].alias("first_pos"),
            F.min("total").alias("min_total"),
            F.max("total").alias("max_total"),
            has_conflict.alias("conflicting"),
        )
        .filter(F.col("copies") > 1)
    )


def tax_slab_summary(validated_rows: DataFrame) -> DataFrame:
    """Sum accepted purchases, vendor credits and net input tax by month, vendor and tax slab.

    Rows are pre-aggregated by document and slab before the document's header and validation result
    are propagated to them, so window partitions stay small regardless of document length.
    """
    slab_totals = (
        validated_rows.filter(F.col("header_pos").isNotNull())
        .groupBy("header_pos", "source_file", F.col("line.slab").alias("slab"))
        .agg(
            F.max("header").alias("header"),
            F.min("fault").alias("fault"),
            F.count("line").alias("n_lines"),
            sum_money("line.rate").alias("rates"),
        )
    )
    document_window = Window.partitionBy("header_pos", "source_file")
    accepted = slab_totals.withColumns(
        {
            "header": F.max("header").over(document_window),
            "fault": F.min("fault").over(document_window),
        }
    ).filter(F.col("fault").isNull() & F.col("slab").isNotNull())

    doc_kind = F.col("header.doc_kind")
    monthly_totals = accepted.groupBy(
        truncate_to_month("header.doc_date").alias("month"),
        F.col("header.party_id").alias("vendor_id"),
        "slab",
    ).agg(
        total("n_lines").alias("n_lines"),
        sum_money("rates", doc_kind == BILL).alias("purchased"),
        sum_money("rates", doc_kind == VENDOR_CREDIT).alias("credited"),
    )
    input_tax = (F.col("purchased") - F.col("credited")) * F.col("slab") / 100
    return monthly_totals.withColumn("input_tax", F.round(input_tax, 2).cast(MONEY))


def party_balances(documents: DataFrame) -> DataFrame:
    """Compute each party's daily charges, credits and running balance."""
    is_credit = F.col("doc_kind").isin(*CREDIT_KINDS)
    daily_totals = documents.groupBy(
        party_kind().alias("party_kind"), "party_id", "doc_date"
    ).agg(
        F.count("*").alias("n_documents"),
        sum_money("total", ~is_credit).alias("charged"),
        sum_money("total", is_credit).alias("credited"),
    )
    party_window = Window.partitionBy("party_kind", "party_id").orderBy("doc_date")
    balance = F.sum(F.col("charged") - F.col("credited")).over(party_window)
    return daily_totals.withColumn("balance", balance.cast(MONEY))


def match_credit_notes(documents: DataFrame) -> DataFrame:
    """Match each credit note to the latest invoice with the referenced number as of the note's date.

    ``over_credited`` is true if the notes matched to that invoice sum to more than its total.
    """
    doc_kind = F.col("doc_kind")
    join_keys = ["party_id", "doc_number"]
    documents = materialize(
        documents.filter(doc_kind.isin(INVOICE, CREDIT_NOTE)), "documents"
    )
    credit_notes = documents.filter(doc_kind == CREDIT_NOTE).select(
        *DOCUMENT_KEYS,
        "total",
        "party_id",
        "doc_date",
        invoice_number("reference").alias("doc_number"),
    )
    numbered_invoices = documents.filter(
        (doc_kind == INVOICE) & F.col("doc_number").isNotNull()
    )
    invoices = first_per_key(
        numbered_invoices.select(*credit_notes.columns),
        [*join_keys, "doc_date"],
        DOCUMENT_KEYS,
    )
    invoices = invoices.withColumn(
        "invoice_date", F.col("doc_date")
    ).withColumnsRenamed(
        {
            "source_file": "invoice_file",
            "header_pos": "invoice_pos",
            "total": "invoice_total",
        }
    )
    matched = materialize(
        as_of_join(credit_notes, invoices, join_keys, "doc_date"), "matched-notes"
    )

    invoice_keys = ["invoice_file", "invoice_pos"]
    credit_totals = matched.groupBy(*invoice_keys).agg(F.sum("total").alias("credited"))
    return lookup(matched, credit_totals, invoice_keys).select(
        *DOCUMENT_KEYS,
        "total",
        *invoice_keys,
        "invoice_total",
        F.datediff("doc_date", "invoice_date").alias("days_after"),
        (F.col("credited") > F.col("invoice_total")).alias("over_credited"),
    )
