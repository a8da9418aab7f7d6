"""Jobs that validate and summarize ledgers and registers before posting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.ledger import books, registers, validation
from tillbook.operators.ledger.layouts import DEBIT_NOTES, PURCHASES
from tillbook.operators.ledger.segments import number_lines, segment
from tillbook.plans.inputs import Tables
from tillbook.plans.ledger.conversion import checked_rows
from tillbook.sinks.reports import quarantine, write_wide_report
from tillbook.workspace import materialize, resolve_output_root


class LedgerValidationError(ValueError):
    """Raised in strict mode when a document fails validation."""


def _load_document_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.document_totals(checked_rows(Tables(spark, data_dir)))


def segment_vouchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger row's kind, parent header and line number."""
    return number_lines(segment(Tables(spark, data_dir)["ledger_rows"]))


def ledger_rejects(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return rejected documents and orphan rows, and quarantine their source rows.

    If ``strict`` is set, raise ``LedgerValidationError`` when there are any rejects.
    """
    tables = Tables(spark, data_dir)
    validated_rows = materialize(
        checked_rows(tables).drop("header", "line"), "checked-rows"
    )
    rejected_rows = validation.rejected_rows(validated_rows, tables["ledger_rows"])
    quarantine(rejected_rows, resolve_output_root(spark, output_dir), "ledger_rows")
    rejects = validation.rejects(validated_rows)
    if strict and (first_reject := rejects.first()):
        raise LedgerValidationError(
            f"{first_reject.source_file}, row {first_reject.row_pos}: {first_reject.reason}"
        )
    return rejects


def ledger_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger file's counts and reconcile its lines against its reported grand total."""
    return books.control_totals(segment(Tables(spark, data_dir)["ledger_rows"]))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that were exported more than once and would be double-posted."""
    return books.duplicate_documents(_load_document_totals(spark, data_dir))


def tax_slab_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases, vendor credits and input tax by month, vendor and tax slab."""
    return books.tax_slab_summary(
        checked_rows(Tables(spark, data_dir), PURCHASES + DEBIT_NOTES)
    )


def party_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running balance for each customer and vendor."""
    return books.party_balances(_load_document_totals(spark, data_dir))


def credit_note_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each credit note to the invoice it references and flag over-credited invoices."""
    return books.match_credit_notes(_load_document_totals(spark, data_dir))


def voucher_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the register vouchers whose debits and credits do not balance."""
    rows = registers.voucher_rows(Tables(spark, data_dir)["voucher_sheets"])
    return registers.unbalanced_vouchers(rows)


def trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each register account's monthly opening balance, debits, credits and closing balance."""
    return registers.trial_balance(Tables(spark, data_dir)["voucher_sheets"])


def voucher_wide(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the registers in wide format, one row per voucher; return the rows with list-valued columns."""
    rows = registers.voucher_rows(Tables(spark, data_dir)["voucher_sheets"])
    vouchers = materialize(registers.voucher_lists(rows), "vouchers")
    write_wide_report(
        vouchers.drop("n_rows"), resolve_output_root(spark, output_dir), "voucher_wide"
    )
    return vouchers
