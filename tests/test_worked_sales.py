"""Test sales reports against hand-computed results, using 11 bill lines and two reporting stores."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.helpers import (
    assert_same_rows,
    make_bill_line,
    parametrize_jobs,
    write_tables,
)
from tillbook.catalog import JOBS

FEB, MAR, APR, MAY = (date(2023, month, 1) for month in (2, 3, 4, 5))
FEB_10 = FEB.replace(day=10)
MAR_10 = MAR.replace(day=10)
APR_11 = APR.replace(day=11)
MAY_2 = MAY.replace(day=2)
MAY_3 = MAY.replace(day=3)

SOAP = {"productcode": 100, "productname": "Soap", "department": "CARE"}
TONIC = {"productcode": 200, "productname": "Tonic", "department": "MED"}
VITS = {
    "productcode": 9944,
    "productname": "Vits",
    "department": "MED",
    "promotionname": "SCHEME",
}
AT_STORE_8 = {
    "alternatestorecode": "8",
    "storecode": 80,
    "customercode": 6,
    "salesmanname": "Bo",
}
WALK_IN = {
    "customercode": 1,
    "salesmanname": "Bo",
    "department": None,
    "billtime": "noon",
}
RETURNED = {"billseries": "SR", "salesmanname": None}

# Two lines of seven units, sold under a promotional scheme in packs of five.
PACKS = Decimal("2.8")


def export_filename(day: date) -> str:
    return f"WS_{day:%b}_2023_Detail.csv"


def make_sale_line(
    day, number, amount, quantity=1, base_value=None, cost=None, **overrides
) -> dict:
    measures = {
        "amount": amount,
        "quantity": quantity,
        "basevalue": base_value,
        "costofsale": cost,
    }
    bill_fields = {
        "source_file": export_filename(day),
        "billdate": f"{day:%d/%m/%Y}",
        "billnumber": number,
    }
    return make_bill_line(**bill_fields | measures | overrides)


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    stock_policy_rows = [
        (70, 100, 2, 9),
        (70, 100, 0, 0),
        (70, 200, 0, 3),
        (80, 300, 1, 2),
    ]
    batch_stock_rows = [("7", 70, 100, 6), ("7", 70, 100, -1), ("RW", 70, 200, 9)]
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        sales_detail=[
            make_sale_line(FEB_10, "1", 100, 1, 80, 60, **SOAP),
            make_sale_line(MAR_10, "1", 50, 2, 40, 10, **TONIC, **AT_STORE_8),
            make_sale_line(APR_11, "2", 300, 3, 240, 180, **SOAP),
            make_sale_line(MAY, "3", 400, 4.9, 320, 240, **SOAP),
            *[make_sale_line(MAY, "3", 75, 7, 60, **VITS)] * 2,
            make_sale_line(MAY, "4", 50, 1, 40, 10, **TONIC | WALK_IN),
            make_sale_line(MAY_3, "1", -100, **SOAP, **RETURNED),
            make_sale_line(MAY_3, "1", -50, **TONIC, **RETURNED, customercode=1),
            make_sale_line(MAY, "9", 1000, alternatestorecode="MKWS", storecode=99),
            make_sale_line(MAY, "8", None, billdate="31/04/2023"),
        ],
        sales_abstract=[
            make_sale_line(FEB_10, "1", 100),
            make_sale_line(MAR_10, "1", 50, **AT_STORE_8, newcustomertype="OLD"),
            make_sale_line(MAY, "3", 555),
            make_sale_line(MAY, "4", 50, customercode=1),
            make_sale_line(MAY_2, "5", 20, customercode=7, newcustomertype="OLD"),
        ],
        product_labels=[SOAP | {"mislabel": "Generic Medicine"}],
        chronic_products=[SOAP | {"acutechronic": "Chronic"}],
        multivitamin_products=[VITS, VITS],
        stock_policy=[
            dict(zip(["storecode", "productcode", "minstock", "maxstock"], row))
            for row in stock_policy_rows
        ],
        batch_stock=[
            dict(zip(["alternatestorecode", "storecode", "productcode", "stock"], row))
            for row in batch_stock_rows
        ],
    )


MONTH_MARGINS = [
    (FEB, 7, 1, 100, 80, 60, 20, 0.25),
    (MAR, 8, 1, 50, 40, 10, 30, 0.75),
    (APR, 7, 1, 300, 240, 180, 60, 0.25),
    (MAY, 7, 2, 600, 480, 250, 230, 230 / 480),
]

EXPECTED = {
    "sales_quality_report": [
        (export_filename(FEB), "kept", 1, 100, 0, 0),
        (export_filename(MAR), "kept", 1, 50, 0, 0),
        (export_filename(APR), "kept", 1, 300, 0, 0),
        (export_filename(MAY), "kept", 6, 450, 1, 1),
        (export_filename(MAY), "excluded_store", 1, 1000, 0, 0),
        (export_filename(MAY), "bad_date", 1, 0, 0, 0),
    ],
    "bill_reconciliation": [
        (70, FEB_10, "1", 1, 100, 100, 0, "matched"),
        (70, APR_11, "2", 1, 300, None, None, "no_header"),
        (70, MAY, "3", 3, 550, 555, 5, "amount_differs"),
        (70, MAY, "4", 1, 50, 50, 0, "matched"),
        (70, MAY_2, "5", 0, None, 20, None, "no_lines"),
        (80, MAR_10, "1", 1, 50, 50, 0, "matched"),
        (99, MAY, "9", 1, 1000, None, None, "no_header"),
    ],
    "new_customer_audit": [
        (70, FEB, 1, 1, 0, 1, 0, 0),
        (80, MAR, 1, 0, 0, 0, 0, 1),
        (70, MAY, 3, 2, 1, 0, 1, 1),
    ],
    "returns_to_sales": [
        (export_filename(MAY), 8, MAY_3, -100, export_filename(MAY), 4, MAY, 400, 2),
        (export_filename(MAY), 9, MAY_3, -50, None, None, None, None, None),
    ],
    "returns_summary": [(MAY_3, 7, "0", 1, -150)],
    "minmax_sales": [
        (FEB, 70, 100, 100, 0),
        (MAR, 80, 50, 0, 50),
        (APR, 70, 300, 300, 0),
        (MAY, 70, 600, 400, 200),
    ],
    "multivitamin_sales": [
        (FEB_10, 7, 70, "Ana", 0, 0),
        (MAR_10, 8, 80, "Bo", 0, 0),
        (APR_11, 7, 70, "Ana", 0, 0),
        (MAY, 7, 70, "Ana", 150, PACKS),
        (MAY, 7, 70, "Bo", 0, 0),
    ],
    "bill_size_mix": [
        (FEB_10, 7, "Ana", 0, 0, 0, 1, 0, 0, 0),
        (MAR_10, 8, "Bo", 50, 0, 0, 1, 0, 0, 0),
        (APR_11, 7, "Ana", 0, 0, 0, 0, 1, 0, 0),
        (MAY, 7, "Ana", 150, 150, PACKS, 0, 0, 0, 1),
        (MAY, 7, "Bo", 50, 0, 0, 1, 0, 0, 0),
    ],
    "bill_product_costs": [
        (FEB_10, 7, 70, "Ana", "1", 100, "Soap", "CARE", 100, 80, 60),
        (MAR_10, 8, 80, "Bo", "1", 200, "Tonic", "MED", 50, 40, 10),
        (APR_11, 7, 70, "Ana", "2", 100, "Soap", "CARE", 300, 240, 180),
        (MAY, 7, 70, "Ana", "3", 100, "Soap", "CARE", 400, 320, 240),
        (MAY, 7, 70, "Ana", "3", 9944, "Vits", "MED", 150, 120, 0),
    ],
    "bill_product_offers": [
        (FEB_10, 7, 70, "Ana", "1", 100, "Soap", 100, 1, 0, 0, 1, 100),
        (MAR_10, 8, 80, "Bo", "1", 200, "Tonic", 50, 2, 0, 0, None, 0),
        (APR_11, 7, 70, "Ana", "2", 100, "Soap", 300, 3, 0, 0, None, 0),
        (MAY, 7, 70, "Ana", "3", 100, "Soap", 400, 4, 0, 0, 1, 400),
        (MAY, 7, 70, "Ana", "3", 9944, "Vits", 150, PACKS, 150, PACKS, 1, 150),
        (MAY, 7, 70, "Bo", "4", 200, "Tonic", 50, 1, 0, 0, 1, 50),
    ],
    "repeat_customers_as_of": [
        (MAY, 7, "Ana", MAY, 550, 550, 1, 400),
        (MAY, 7, "Bo", MAY, 50, 0, 0, 0),
    ],
    "repeat_acute_chronic": [
        (MAY, 7, "Ana", MAY, "Chronic", 1, 400, 1, 400, 1, 400),
        (MAY, 7, "Ana", MAY, "Acute", 1, 150, 1, 150, 0, 0),
        (MAY, 7, "Bo", MAY, "Acute", 1, 50, 0, 0, 0, 0),
    ],
    "report_preview": [
        (1, 7, 100, 1, None, 3, 4, 3, Decimal("2.67"), "Moving"),
        (2, 7, 200, None, None, None, 1, 1, 1, "Moving"),
        (3, 7, 9944, None, None, None, 14, 1, 14, "Moving"),
        (4, 8, 200, None, 2, None, None, 1, 2, "Moving"),
    ],
    "abc_classes": [
        (7, 100, 800, 1, 0, "A"),
        (7, 9944, 150, 2, 800, "B"),
        (7, 200, 50, 3, 950, "C"),
        (8, 200, 50, 1, 0, "A"),
    ],
    "store_product_overview": [
        (70, 100, 8, 800, MAY, 5, 2, 9),
        (70, 200, 1, 50, MAY, None, 0, 3),
        (70, 9944, 14, 150, MAY, None, None, None),
        (80, 200, 2, 50, MAR_10, None, None, None),
        (80, 300, None, None, None, None, 1, 2),
    ],
    "margin_rollup": [
        (3, FEB, 7, "CARE", 1, 100, 80, 60, 20, 0.25),
        (3, MAR, 8, "MED", 1, 50, 40, 10, 30, 0.75),
        (3, APR, 7, "CARE", 1, 300, 240, 180, 60, 0.25),
        (3, MAY, 7, "CARE", 1, 400, 320, 240, 80, 0.25),
        (3, MAY, 7, "MED", 1, 150, 120, 0, 120, 1.0),
        (3, MAY, 7, "(none)", 1, 50, 40, 10, 30, 0.75),
        *(
            (2, month, store, None, *metrics)
            for month, store, *metrics in MONTH_MARGINS
        ),
        *((1, month, None, None, *metrics) for month, _, *metrics in MONTH_MARGINS),
        (0, None, None, None, 5, 1050, 840, 500, 340, 340 / 840),
    ],
    "salesperson_ranking": [
        (FEB, 7, "Ana", 100, 100, 1.0, 1, 1),
        (MAR, 8, "Bo", 50, 0, 0.0, 1, 1),
        (APR, 7, "Ana", 300, 300, 1.0, 1, 1),
        (MAY, 7, "Ana", 550, 400, 400 / 550, 1, 1),
        (MAY, 7, "Bo", 50, 0, 0.0, 2, 2),
    ],
    "retention_cohorts": [
        (7, FEB, 0, 1, 100, 1, 1.0),
        (7, FEB, 2, 1, 300, 1, 1.0),
        (7, FEB, 3, 1, 550, 1, 1.0),
        (8, MAR, 0, 1, 50, 1, 1.0),
    ],
    "chronic_refill_gaps": [(5, 100, 3, MAY, 40.0, 60, 40, False)],
}


@parametrize_jobs(*(JOBS[name] for name in EXPECTED), on=["shop"])
def test_report_returns_expected_rows(job, result):
    assert_same_rows(result.rows, EXPECTED[job.__name__])


@parametrize_jobs(JOBS["scorecard"], on=["shop"])
def test_scorecard_uses_stock_policy_and_multivitamin_products(result):
    assert sorted((row.username, row.amount, *row[-7:]) for row in result.rows) == [
        ("Ana", 550, 150, 150, PACKS, 0, 0, 0, 1),
        ("Bo", 50, 50, 0, 0, 1, 0, 0, 0),
    ]
