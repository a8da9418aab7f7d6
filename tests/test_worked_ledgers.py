"""Test ledger jobs against hand-computed results, using a small ledger in each of the 12 layouts."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from tests.helpers import assert_same_rows, parametrize_jobs, write_tables
from tillbook.catalog import JOBS
from tillbook.schemas import TABLE_SCHEMAS

# Each row is (date, name, remaining cells by column index). All names and IDs are synthetic.
LEDGERS = {
    "sales_a/1": [
        ("", "Soap_5", {8: "9"}),
        ("1-Jun-23", "Bela", {3: "S_1", 17: "0.50"}),
        ("", "Soap_5", {8: "100"}),
        ("", "Oil_12", {8: "20"}),
        ("", "Grand Total", {8: "125"}),
    ],
    "sales_b/1": [
        ("2-jun-23", "Bela", {4: "S-1", 16: "-1"}),
        ("", "Soap_5", {7: "31"}),
        ("3-Jun-23", "Bela", {4: "S2"}),
        ("3-Jun-23", "Nobody", {4: "S3"}),
        ("", "Soap_5", {7: "junk"}),
    ],
    "service_flat/1": [
        ("4-Jun-23", "Bela", {14: "40", 17: "1"}),
        ("", "Grand Total", {14: "40"}),
    ],
    "service_lines/1": [
        ("\ufeff6/5/23", "Bela", {3: "V_1", 9: "50", 17: "2"}),
        ("", "anything", {8: "8"}),
    ],
    "purchase_a/1": [
        ("1-Jun-23", "Eko", {2: "Eko Ltd", 3: "P1", 4: "x", 16: "0.25", 20: "0.75"}),
        ("", "Soap_5", {8: "200"}),
    ],
    "purchase_b/1": [
        ("2-Jun-23", "Eko", {4: "x", 5: "P2", 16: "3", 20: "99"}),
        ("", "Oil_12", {8: "100"}),
        ("2-Jun-23", "Eko", {4: "x", 5: "P9"}),
        ("", "Tea_7", {8: "1"}),
    ],
    "purchase_c/1": [
        ("1-Jul-23", "Eko", {4: "x", 5: "P3", 16: "1", 20: "1"}),
        ("", "Soap_5", {8: "10.10"}),
    ],
    "credit_a/1": [
        ("Date", "Particulars", {2: "Number"}),
        ("6/6/23", "Bela", {2: "C_1", 3: "S_1", 17: "1"}),
        ("", "Soap_5", {12: "19"}),
    ],
    "credit_b/1": [
        ("1-Jun-23", "Bela", {2: "C2", 3: "S-1", 21: "2"}),
        ("", "Oil_12", {12: "3"}),
    ],
    "credit_c/1": [
        ("Date", "Particulars", {4: "Number"}),
        ("7-Jun-23", "Bela", {4: "C3", 5: "S-1", 17: "-1"}),
        ("", "Soap_5", {10: "12"}),
    ],
    "debit_a/1": [
        ("Date", "Particulars", {2: "Number"}),
        ("2-Jun-23", "Eko", {2: "D_1", 3: "TAX1"}),
        ("", "Soap_5", {7: "50"}),
    ],
    "debit_b/1": [("3-Jun-23", "Eko", {2: "D2"}), ("", "Oil_12", {12: "-25"})],
}
MASTER_ENTRIES = [
    ("customer", "Bela", "c1"),
    ("customer", "Bela", "c2"),
    ("tax_type", "Bela", "consumer"),
    ("vendor", "Eko", "v1"),
    ("item", "Soap_5", "i5"),
    ("item", "Oil_12", "i12"),
    ("item", "Tea_7", "i7"),
    ("item", "", "nameless"),
]
POSTING_ATTEMPTS = [
    (1, "invoice", "S-1", 201),
    *[(2, "bill", "P1", 429)] * 2,
    (3, "bill", "P1", None),
    (4, "bill", "P2", 201),
    (5, "bill", "P2", 201),
    (6, "bill", "P7", 201),
    (7, "bill", None, 500),
    (8, "credit_note", "C2", 200),
    (9, "bill", "P9", 400),
]
VOUCHER_SHEET_ROWS = [
    ("0", 99, None),
    ("", 5, None),
    ("7", 10, None),
    ("", None, 10),
    ("8", 4, 1),
    ("7", 2, 2),
]


def june_date(day: int) -> date:
    return date(2023, 6, day)


def timestamp_at_minute(minute: int) -> datetime:
    return datetime(2023, 6, 9, 9, minute)


@pytest.fixture(scope="module")
def books(tmp_path_factory) -> str:
    table_rows = {
        "ledger_rows": [
            (
                file,
                position,
                [day, name, *(cells.get(i, "") for i in range(2, max(cells) + 1))],
            )
            for file, ledger in LEDGERS.items()
            for position, (day, name, cells) in enumerate(ledger, 1)
        ],
        "book_masters": [
            (n, *entry, june_date(n)) for n, entry in enumerate(MASTER_ENTRIES, 1)
        ],
        "posting_log": [
            (n, *key, timestamp_at_minute(n), status, f"#{n}")
            for n, *key, status in POSTING_ATTEMPTS
        ],
    }
    return write_tables(
        tmp_path_factory.mktemp("books"),
        voucher_sheets=[
            dict(zip(["vch_no", "debit", "credit"], row)) for row in VOUCHER_SHEET_ROWS
        ],
        **{
            name: [
                dict(zip(TABLE_SCHEMAS[name].names, row)) for row in table_rows[name]
            ]
            for name in table_rows
        },
    )


def make_invoice_row(
    file, position, line_order, day, doc_number, adjustment, item_id, rate
):
    header = june_date(day), "c2", doc_number, "24", adjustment, False
    return file, position, line_order, *header, item_id, rate, 1 if item_id else None


def make_bill_row(file, bill_date, supplier, doc_number, adjustment, tax_slab, rate):
    line_item = f"i{tax_slab}", rate, 1, f"tax_{tax_slab}", "eligible", "purchases"
    return (
        file,
        1,
        1,
        bill_date,
        "v1",
        supplier,
        doc_number,
        "24",
        "24",
        adjustment,
        *line_item,
    )


def credit_note(
    file, position, day, doc_number, invoice_number, adjustment, tax_type, item_id, rate
):
    header = (
        june_date(day),
        "c2",
        doc_number,
        False,
        False,
        invoice_number,
        adjustment,
        tax_type,
    )
    return file, position, 1, *header, "sales_return", "adjustment", item_id, rate, 1


def vendor_credit(file, position, day, doc_number, tax_number, tax_slab, rate):
    header = (
        june_date(day),
        "v1",
        doc_number,
        False,
        tax_number,
        False,
        "registered",
        tax_number,
    )
    return (
        file,
        position,
        1,
        *header,
        f"i{tax_slab}",
        rate,
        1,
        f"tax_{tax_slab}",
        "eligible",
    )


JULY = date(2023, 7, 1)

EXPECTED = {
    "sales_invoices": [
        make_invoice_row("sales_a/1", 2, 1, 1, "S-1", D("0.5"), "i5", 100),
        make_invoice_row("sales_a/1", 2, 2, 1, "S-1", D("0.5"), "i12", 20),
        make_invoice_row("sales_b/1", 1, 1, 2, "S-1", -1, "i5", 31),
        make_invoice_row("sales_b/1", 3, 0, 3, "S2", 0, None, None),
    ],
    "service_invoices_flat": [
        make_invoice_row("service_flat/1", 1, 1, 4, None, 1, "service", 40)
    ],
    "service_invoices": [
        make_invoice_row("service_lines/1", 1, 1, 5, "V-1", 2, "service", 50),
        make_invoice_row("service_lines/1", 1, 2, 5, "V-1", 2, "service", 8),
    ],
    "purchase_bills": [
        make_bill_row("purchase_a/1", june_date(1), "Eko Ltd", "P1", 1, 5, 200),
        make_bill_row("purchase_b/1", june_date(2), None, "P2", 3, 12, 100),
        make_bill_row("purchase_c/1", JULY, None, "P3", 2, 5, D("10.1")),
    ],
    "credit_notes": [
        credit_note("credit_a/1", 2, 6, "C_1", "S_1", 1, "consumer", "i5", 19),
        credit_note("credit_b/1", 1, 1, "C2", "S-1", 2, "registered", "i12", 3),
        credit_note("credit_c/1", 2, 7, "C3", "S-1", -1, "consumer", "i5", 12),
    ],
    "vendor_credits": [
        vendor_credit("debit_a/1", 2, 2, "D_1", "TAX1", 5, 50),
        vendor_credit("debit_b/1", 1, 3, "D2", None, 12, -25),
    ],
    "ledger_control_totals": [
        ("sales_a/1", 5, 1, 2, 1, 0, 120, 125, 5),
        ("sales_b/1", 5, 3, 2, 0, 1, 31, None, None),
        ("service_flat/1", 2, 2, 2, 0, 0, 80, None, None),
        ("service_lines/1", 2, 1, 2, 0, 0, 58, None, None),
        ("purchase_a/1", 2, 1, 1, 0, 0, 200, None, None),
        ("purchase_b/1", 4, 2, 2, 0, 0, 101, None, None),
        ("purchase_c/1", 2, 1, 1, 0, 0, D("10.1"), None, None),
        ("credit_a/1", 3, 1, 1, 0, 0, 19, None, None),
        ("credit_b/1", 2, 1, 1, 0, 0, 3, None, None),
        ("credit_c/1", 3, 1, 1, 0, 0, 12, None, None),
        ("debit_a/1", 3, 1, 1, 0, 0, 50, None, None),
        ("debit_b/1", 2, 1, 1, 0, 0, -25, None, None),
    ],
    "duplicate_documents": [
        ("invoice", "c2", "S-1", 2, 2, "sales_a/1", 2, 30, D("120.5"), True)
    ],
    "tax_slab_summary": [
        (june_date(1), "v1", 5, 2, 200, 50, D("7.5")),
        (june_date(1), "v1", 12, 2, 100, -25, 15),
        (JULY, "v1", 5, 1, D("10.1"), 0, D("0.51")),
    ],
    "party_balances": [
        ("customer", "c2", june_date(1), 2, D("120.5"), 5, D("115.5")),
        ("customer", "c2", june_date(2), 1, 30, 0, D("145.5")),
        ("customer", "c2", june_date(3), 1, 0, 0, D("145.5")),
        ("customer", "c2", june_date(4), 1, 41, 0, D("186.5")),
        ("customer", "c2", june_date(5), 1, 60, 0, D("246.5")),
        ("customer", "c2", june_date(6), 1, 0, 20, D("226.5")),
        ("customer", "c2", june_date(7), 1, 0, 11, D("215.5")),
        ("vendor", "v1", june_date(1), 1, 201, 0, 201),
        ("vendor", "v1", june_date(2), 2, 103, 50, 254),
        ("vendor", "v1", june_date(3), 1, 0, -25, 279),
        ("vendor", "v1", JULY, 1, D("12.1"), 0, D("291.1")),
    ],
    "credit_note_matching": [
        ("credit_a/1", 2, 20, "sales_b/1", 1, 30, 4, True),
        ("credit_b/1", 1, 5, "sales_a/1", 2, D("120.5"), 0, False),
        ("credit_c/1", 2, 11, "sales_b/1", 1, 30, 5, True),
    ],
    "voucher_balance_check": [("export.csv", "8", 5, 1, 4, 1, 3)],
    "master_upsert": [
        ("customer", "Bela", 2, "c2", 2, june_date(1)),
        ("tax_type", "Bela", 3, "consumer", 1, june_date(3)),
        ("vendor", "Eko", 4, "v1", 1, june_date(4)),
        ("item", "Soap_5", 5, "i5", 1, june_date(5)),
        ("item", "Oil_12", 6, "i12", 1, june_date(6)),
        ("item", "Tea_7", 7, "i7", 1, june_date(7)),
    ],
    "posting_failures": [
        ("bill", "P1", 2, timestamp_at_minute(2), timestamp_at_minute(3), None, "#3"),
        ("bill", "P9", 1, timestamp_at_minute(9), timestamp_at_minute(9), 400, "#9"),
    ],
    "post_replay_list": [
        ("bill", "P1", 1, 1, 201, 0, "posted"),
        ("bill", "P9", 0, 0, 0, 1, "failed"),
    ],
    "posting_reconciliation": [
        ("invoice", "S-1", 2, 1, D("150.5"), "partly_posted"),
        ("invoice", "S2", 1, 0, 0, "not_posted"),
        ("invoice", "V-1", 1, 0, 60, "not_posted"),
        ("bill", "P1", 1, 0, 201, "not_posted"),
        ("bill", "P2", 1, 2, 103, "posted_too_often"),
        ("bill", "P3", 1, 0, D("12.1"), "not_posted"),
        ("bill", "P7", 0, 1, None, "not_in_ledgers"),
        ("credit_note", "C_1", 1, 0, 20, "not_posted"),
        ("credit_note", "C2", 1, 1, 5, "agreed"),
        ("credit_note", "C3", 1, 0, 11, "not_posted"),
        ("vendor_credit", "D_1", 1, 0, 50, "not_posted"),
        ("vendor_credit", "D2", 1, 0, -25, "not_posted"),
    ],
    "resume_posting": [
        ("sales_a/1", 2, "invoice", "S-1", 1, "skipped", None),
        ("sales_b/1", 1, "invoice", "S-1", 1, "skipped", None),
        ("sales_b/1", 3, "invoice", "S2", 0, "sent", 400),
        ("service_flat/1", 1, "invoice", None, 0, "sent", 400),
        ("service_lines/1", 1, "invoice", "V-1", 0, "sent", 201),
        ("purchase_a/1", 1, "bill", "P1", 2, "sent", 201),
        ("purchase_b/1", 1, "bill", "P2", 2, "skipped", None),
        ("purchase_c/1", 1, "bill", "P3", 0, "sent", 201),
        ("credit_a/1", 2, "credit_note", "C_1", 0, "sent", 201),
        ("credit_b/1", 1, "credit_note", "C2", 1, "skipped", None),
        ("credit_c/1", 2, "credit_note", "C3", 0, "sent", 201),
        ("debit_a/1", 2, "vendor_credit", "D_1", 0, "sent", 201),
        ("debit_b/1", 1, "vendor_credit", "D2", 0, "sent", 422),
    ],
}


@parametrize_jobs(*(JOBS[name] for name in EXPECTED), on=["books"])
def test_job_returns_expected_rows(job, result):
    assert_same_rows(result.rows, EXPECTED[job.__name__])
