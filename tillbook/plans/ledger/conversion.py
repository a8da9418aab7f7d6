"""Jobs that convert ledger exports into documents for the accounting service.

Each job appends accepted documents to ``<output_dir>/documents`` as JSON Lines and the rows of
rejected documents to ``<output_dir>/rejects``, then reads back and returns the appended documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.ledger import layouts as known
from tillbook.operators.ledger.attempts import never_accepted
from tillbook.operators.ledger.documents import document_lines, document_summaries
from tillbook.operators.ledger.layouts import Accounts, Layout
from tillbook.operators.ledger.segments import filter_by_layouts, segment
from tillbook.operators.ledger.validation import validate_rows, filter_by_doc_numbers
from tillbook.plans.inputs import Tables
from tillbook.sinks.documents import append_documents
from tillbook.workspace import materialize, resolve_output_root

DEFAULT_ACCOUNTS = Accounts()


def checked_rows(
    tables: Tables,
    layouts: Sequence[Layout] = known.LAYOUTS,
    accounts: Accounts = DEFAULT_ACCOUNTS,
) -> DataFrame:
    """Assign the ledger rows for ``layouts`` to documents and validate them against master data."""
    return validate_rows(
        segment(tables["ledger_rows"], layouts), tables["book_masters"], accounts
    )


def convert_documents(
    tables: Tables,
    layouts: Sequence[Layout],
    accounts: Accounts,
    output_dir: str | None,
    numbers: DataFrame | None = None,
) -> DataFrame:
    """Append and return the documents for ``layouts``, optionally filtered by document ``numbers``."""
    validated_rows = materialize(
        checked_rows(tables, layouts, accounts), "checked-rows"
    )
    if numbers is not None:
        validated_rows = materialize(
            filter_by_doc_numbers(validated_rows, numbers), "listed-rows"
        )
    output_root = resolve_output_root(tables.spark, output_dir)
    return append_documents(
        validated_rows,
        filter_by_layouts(tables["ledger_rows"], layouts),
        output_root,
        accounts,
    )


def ledger_documents_json(
    spark: SparkSession,
    data_dir: str,
    *,
    layouts: Sequence[Layout] = known.LAYOUTS,
    accounts: Accounts = DEFAULT_ACCOUNTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Convert the ledgers of all layouts in a single run and return one row per document."""
    return document_summaries(
        convert_documents(Tables(spark, data_dir), layouts, accounts, output_dir)
    )


def sales_invoices(
    spark: SparkSession,
    data_dir: str,
    *,
    layouts: Sequence[Layout] = known.SALES,
    accounts: Accounts = DEFAULT_ACCOUNTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Convert sales ledgers into invoices and return one row per line item."""
    documents = convert_documents(
        Tables(spark, data_dir), layouts, accounts, output_dir
    )
    return document_lines(documents, known.INVOICE)


def service_invoices_flat(
    spark: SparkSession,
    data_dir: str,
    *,
    layouts: Sequence[Layout] = known.FLAT_SERVICES,
    accounts: Accounts = DEFAULT_ACCOUNTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Convert each row of the flat service ledgers into an invoice with a single line item."""
    documents = convert_documents(
        Tables(spark, data_dir), layouts, accounts, output_dir
    )
    return document_lines(documents, known.INVOICE)


def service_invoices(
    spark: SparkSession,
    data_dir: str,
    *,
    layouts: Sequence[Layout] = known.SERVICES,
    accounts: Accounts = DEFAULT_ACCOUNTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Convert service ledgers into invoices and return one row per line item.

    In these ledgers, a document's header row is also its first line item.
    """
    documents = convert_documents(
        Tables(spark, data_dir), layouts, accounts, output_dir
    )
    return document_lines(documents, known.INVOICE)


def purchase_bills(
    spark: SparkSession,
    data_dir: str,
    *,
    layouts: Sequence[Layout] = known.PURCHASES,
    accounts: Accounts = DEFAULT_ACCOUNTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Convert purchase ledgers into vendor bills with tax slabs and return one row per line item."""
    documents = convert_documents(
        Tables(spark, data_dir), layouts, accounts, output_dir
    )
    return document_lines(documents, known.BILL)


def purchase_bills_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    numbers: DataFrame | Sequence[str] | None = None,
    layouts: Sequence[Layout] = known.PURCHASES,
    accounts: Accounts = DEFAULT_ACCOUNTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Reprocess the bills listed in ``numbers``, defaulting to those that were never accepted."""
    tables = Tables(spark, data_dir)
    if numbers is None:
        failed_bills = never_accepted(tables["posting_log"]).filter(
            F.col("doc_kind") == known.BILL
        )
        numbers = failed_bills.select("doc_number")
    elif not isinstance(numbers, DataFrame):
        numbers = spark.createDataFrame(list(numbers), "string")
    return document_lines(
        convert_documents(tables, layouts, accounts, output_dir, numbers), known.BILL
    )


def credit_notes(
    spark: SparkSession,
    data_dir: str,
    *,
    layouts: Sequence[Layout] = known.SALES_RETURNS,
    accounts: Accounts = DEFAULT_ACCOUNTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Convert sales-return ledgers into credit notes and return one row per line item."""
    documents = convert_documents(
        Tables(spark, data_dir), layouts, accounts, output_dir
    )
    return document_lines(documents, known.CREDIT_NOTE)


def vendor_credits(
    spark: SparkSession,
    data_dir: str,
    *,
    layouts: Sequence[Layout] = known.DEBIT_NOTES,
    accounts: Accounts = DEFAULT_ACCOUNTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Convert debit-note ledgers into vendor credits with tax slabs and return one row per line item."""
    documents = convert_documents(
        Tables(spark, data_dir), layouts, accounts, output_dir
    )
    return document_lines(documents, known.VENDOR_CREDIT)
