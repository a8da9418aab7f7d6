"""Tests for ledger conversion on handwritten rows. All names and IDs are fictitious."""

from __future__ import annotations

import csv
import io
import json

import pytest

from tests.helpers import (
    assert_same_rows,
    edit_distance,
    files_under,
    run_reference_sql,
    values,
    write_tables,
)
from tillbook.operators.ledger.layouts import BILL, Accounts, Layout
from tillbook.operators.ledger.registers import unbalanced_vouchers, voucher_rows
from tillbook.operators.ledger.segments import number_lines, segment
from tillbook.plans.inputs import Tables
from tillbook.plans.ledger import controls, conversion, names
from tillbook.sinks.documents import read_documents

COMPACT_LAYOUTS = [
    Layout("compact", BILL, marker=2, number=2, rate=3, adjustments=(4, 5))
]
ACCOUNTS = Accounts(
    place_of_supply="27", purchase_account_id="acc", tax_ids={12: "t12"}
)
VENDOR_ID = "7700000000000000001"
LEDGER = [
    ["", "Soap_12", "", "9"],
    ["1-Jun-23", "Eko", "B_1", "", "0.25", "-1"],
    ["", "Soap_12", "", "10"],
    [],
    ["", "Soap_12_old", "", "2.5"],
    ["2-Jun-23", "Eko", "B_2"],
    ["", "Soap_12", "", "1"],
    ["", "Soap", "", "1"],
    ["3-Jun-23", "Eko", "B_1"],
    ["", "Grand Total", "", "23.5"],
]


@pytest.fixture(scope="module")
def books(tmp_path_factory):
    entries = [("vendor", "Eko", "replaced"), ("vendor", "Eko", VENDOR_ID)]
    entries += [
        ("item", name, name.lower()) for name in ("Soap_12", "Soap_12_old", "Soap")
    ]
    return write_tables(
        tmp_path_factory.mktemp("books"),
        ledger_rows=[
            {"source_file": "compact/june.csv", "cells": cells} for cells in LEDGER
        ],
        book_masters=[
            {
                "entry_no": number,
                "master_kind": kind,
                "entry_name": name,
                "entry_value": value,
            }
            for number, (kind, name, value) in enumerate(entries)
        ],
    )


def read_written_documents(output_dir):
    texts = [path.read_text() for path in files_under(output_dir / "documents")]
    documents = [json.loads(line) for text in texts for line in text.splitlines()]
    return sorted(documents, key=lambda document: document["header_pos"])


def test_custom_layout_requires_only_cell_positions(spark, books, tmp_path):
    conversion.purchase_bills(
        spark,
        books,
        layouts=COMPACT_LAYOUTS,
        accounts=ACCOUNTS,
        output_dir=str(tmp_path),
    )
    common_fields = {
        "quantity": 1,
        "tax_id": "t12",
        "itc_eligibility": "eligible",
        "account_id": "acc",
    }
    first_bill = {
        "source_file": "compact/june.csv",
        "header_pos": 2,
        "doc_kind": "bill",
        "doc_date": "2023-06-01",
        "vendor_id": VENDOR_ID,
        "supplier_name": None,
        "bill_number": "B_1",
        "source_of_supply": "27",
        "destination_of_supply": "27",
        "adjustment": -0.75,
        "line_items": [
            {"item_order": 1, "item_id": "soap_12", "rate": 10, **common_fields},
            {"item_order": 2, "item_id": "soap_12_old", "rate": 2.5, **common_fields},
        ],
    }
    last_bill = first_bill | {
        "header_pos": 9,
        "doc_date": "2023-06-03",
        "adjustment": 0,
        "line_items": [],
    }
    assert read_written_documents(tmp_path) == [first_bill, last_bill]

    rejects_df = spark.read.parquet(str(tmp_path / "rejects"))
    reasons = {1: "orphan_line", 6: "bad_slab", 7: "bad_slab", 8: "bad_slab"}
    expected = [
        (position, reason, LEDGER[position - 1]) for position, reason in reasons.items()
    ]
    assert values(rejects_df, "row_pos", "reason", "cells") == expected


def test_replay_appends_requested_documents_in_full(spark, books, tmp_path):
    def replay(*numbers):
        return conversion.purchase_bills_replay(
            spark,
            books,
            numbers=numbers,
            layouts=COMPACT_LAYOUTS,
            output_dir=str(tmp_path),
        )

    assert values(replay("B_1", "B_1"), "header_pos", "item_order") == [
        (2, 1),
        (2, 2),
        (9, 0),
    ]
    assert replay("B_2", "B_9").isEmpty()
    assert read_documents(spark, str(tmp_path)).count() == 2
    assert values(spark.read.parquet(str(tmp_path / "rejects")), "row_pos") == [
        (6,),
        (7,),
        (8,),
    ]


@pytest.mark.parametrize("block_rows", [1, 5])
def test_documents_and_vouchers_can_span_multiple_blocks(spark, odd_data, block_rows):
    tables = Tables(spark, odd_data)
    numbered_df = number_lines(
        segment(tables["ledger_rows"], block_rows=block_rows), block_rows
    )
    assert_same_rows(numbered_df, run_reference_sql(odd_data, "segment_vouchers"))
    unbalanced_df = unbalanced_vouchers(
        voucher_rows(tables["voucher_sheets"], block_rows)
    )
    assert_same_rows(
        unbalanced_df, run_reference_sql(odd_data, "voucher_balance_check")
    )


def test_strict_mode_raises_on_any_reject(spark, odd_data, no_data):
    assert controls.ledger_rejects(spark, no_data, strict=True).isEmpty()
    with pytest.raises(controls.LedgerValidationError):
        controls.ledger_rejects(spark, odd_data, strict=True)


def test_wide_register_column_count_matches_longest_voucher(spark, tmp_path):
    sheet = [
        ("0", "Opening"),
        (None, "Stray"),
        ("1", "a"),
        ("2", "b"),
        (None, None),
        ("1", "c"),
    ]
    sheet += [("", 'd, "e"\nf')]
    rows = [{"vch_no": number, "particulars": text} for number, text in sheet]
    data_dir = write_tables(tmp_path / "data", voucher_sheets=rows)
    controls.voucher_wide(spark, data_dir, output_dir=str(tmp_path))

    parts = [
        io.StringIO(path.read_text()) for path in files_under(tmp_path / "voucher_wide")
    ]
    wide_rows = {row["vch_no"]: row for part in parts for row in csv.DictReader(part)}
    particulars = {
        number: [row[f"particulars_{n}"] for n in range(3)]
        for number, row in wide_rows.items()
    }
    assert particulars == {"1": ["a", "c", 'd, "e"\nf'], "2": ["b", "", ""]}
    assert len(wide_rows["1"]) == 2 + 5 * 3


@pytest.mark.parametrize("data", ["sample_data", "odd_data", "no_data"])
def test_name_suggestions_match_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    entries = run_reference_sql(data_dir, "current_masters")
    expected = []
    for kind, name, *_ in run_reference_sql(data_dir, "unmatched_names"):
        scored = [
            (
                edit_distance(name.strip(" ").lower(), master_name.strip(" ").lower()),
                master_name,
                value,
            )
            for master_kind, master_name, value in entries
            if master_kind == kind
        ]
        distance, master_name, value = min(
            (s for s in scored if s[0] <= 2), default=(None,) * 3
        )
        expected.append((kind, name, master_name, value, distance))
    assert_same_rows(names.suggest_master_names(spark, data_dir), expected)
