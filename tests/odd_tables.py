"""Generate small input tables that cover the edge cases their formats allow.

All names, amounts and corrupt files are synthetic. Values are drawn from short lists so that keys
collide often and different kinds of invalid data occur together.
"""

from __future__ import annotations

import csv
import io
import random
import zipfile
from datetime import date, datetime, timedelta
from decimal import Decimal

from tillbook.operators.ledger.layouts import LAYOUTS, Layout
from tillbook.schemas import ABSTRACT_COLUMNS, DETAIL_COLUMNS, POLICY_COLUMNS

MONTHS = [date(2022, 12, 1), *(date(2023, month, 1) for month in range(1, 7))]
PRODUCTS = [3905, 9944, 9947, 15828, 18542, 4535, *range(1, 15)]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    'say "when", twice',
    "two\nlines",
    "car\rriage",
    "back\\slash",
    "ज़ो😀",
]
INVALID_DATES = [
    None,
    "",
    "31/02/2023",
    "2023-05-04",
    "4/5/23",
    "1/5/0000",
    " 1/5/2023",
    "1/5/2023\n",
]
INVALID_STORE_CODES = [None, "", "MKWS", "ho", " 2", "2 ", "+2", "9" * 19]
EDGE_CASE_QUANTITIES = [None, Decimal("0.5"), Decimal("-2.5")]
PROMOTIONS = [None, "SCHEME A", "scheme", "Disc 2 Perc SCHEME", "Disc 2 Perc"]
MALFORMED_NUMBERS = ["", " 5", "1,200.00", "1.234", "1e3", "+4", "5.", "५"]
LABELS = [
    "Generic Medicine",
    "Generic OTC",
    "Branded OTC",
    "Branded Medicine",
    "Private Label",
]
LABELS += ["Private Labels", "Branded Direct Medicine"]
CUSTOMERS = ["Asha Clinic", "Bela & Sons, Retail", "Chen Santé", "Dara Care Home"]
VENDORS = ["Eko Traders", "Fen Agencies", "Asha Clinic"]
ITEMS = ["Soap_12", 'Gauze 2"_5', "Syrup_0", "Gel_18_old", "Tonic_28"]


class RandomDataGenerator(random.Random):
    def pick(self, common_values, edge_cases=(), edge_probability=0.08):
        return self.choice(
            list(edge_cases)
            if edge_cases and self.random() < edge_probability
            else list(common_values)
        )

    def money(self):
        common_values = [Decimal(self.randrange(1, 40_000)) / 100] * 3 + [
            Decimal(150),
            Decimal(500),
        ]
        return self.pick(
            common_values, [None, Decimal(0), Decimal("-12.34"), Decimal(300)]
        )


def _generate_bill(
    rng: RandomDataGenerator, month: date
) -> tuple[list[dict], list[dict]]:
    """Return the line and header rows of one bill. Either may be empty; headers may conflict."""
    day = month.replace(day=rng.choice([1, 2, 15, 28]))
    store, counter = rng.choice(
        [("2", 20), ("2", 21), ("003", 30), ("HO", 10), ("1", 11)]
    )
    customer = rng.pick(range(1, 25), [None, 1, 0, -7], 0.2)
    shared_fields = {
        "alternatestorecode": rng.pick([store], INVALID_STORE_CODES),
        "storecode": rng.pick([counter], [None], 0.03),
        "billseries": rng.pick(["SC"] * 5 + ["SR"], [None, "sc", "ST"]),
        "billnumber": rng.pick(
            map(str, range(1, 30)), [None, "", "007", "A-1", "9" * 18]
        ),
    }

    def generate_bill_date():
        formatted_dates = [f"{day:%d/%m/%Y}", f"{day.day}/{day.month}/{day.year}"]
        return rng.pick(
            formatted_dates,
            [*INVALID_DATES, "5/10/1582", "1/1/0002", "1/11/9999"],
            0.03,
        )

    seller = rng.pick(["Ana", "Bo"], ["ana", "Bo ", "0", *EDGE_CASE_TEXTS], 0.15)
    times = ["12:05AM", "7:59am", "08:00AM", "09:00AM", "10:01AM", "12:00PM", "11:30PM"]
    time = rng.pick(times, [None, "13:00PM", "0:10AM", "9:5PM", "9:05 PM"])
    lines = []
    for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 9])):
        product = rng.pick(PRODUCTS, [None], 0.03)
        line = shared_fields | {
            "alternatestorecode": rng.pick(
                [shared_fields["alternatestorecode"]], ["4"], 0.02
            ),
            "billdate": generate_bill_date(),
            "billtime": time,
            "salesmanname": rng.pick([seller], ["Cy"]),
            "customercode": rng.pick([customer], [None, 5]),
            "customername": rng.pick(["Someone"], EDGE_CASE_TEXTS),
            "productcode": product,
            "productname": rng.pick([f"Product {product}"], EDGE_CASE_TEXTS),
            "batch": "B1",
            "department": rng.pick(["TABLETS", "LIQUIDS"], [None, "", "(none)"]),
            "promotionname": rng.choice(PROMOTIONS),
            "quantity": rng.pick(map(Decimal, range(1, 9)), EDGE_CASE_QUANTITIES),
            **{
                name: rng.money()
                for name in ("amount", "tax", "costofsale", "basevalue")
            },
        }
        lines += [line] * rng.pick([1], [2])
    headers = [
        shared_fields
        | {
            "storename": rng.pick(["Main Road"], [None, ""]),
            "billdate": generate_bill_date(),
            "customercode": customer,
            "newcustomertype": rng.pick(["NEW", "OLD"], [None, "new", "NEW "]),
            "amount": rng.pick(
                [rng.money()], [sum(line["amount"] or 0 for line in lines)], 0.5
            ),
        }
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]
    return lines, headers


def _assign_row_positions(
    rng: RandomDataGenerator, files: dict[str, list[dict]]
) -> list[dict]:
    """Assign row positions with a random start and occasional large gaps, then shuffle the rows."""
    rows = []
    for name, file_rows in files.items():
        position = rng.choice([-3, 0, 70_000])
        for row in file_rows:
            position += rng.pick([1], [2, 100_000])
            rows.append({"source_file": name, "row_pos": position, **row})
    rng.shuffle(rows)
    return rows


def _generate_sales_tables(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    detail, abstract = {}, {}
    for _ in range(700):
        month = rng.choice(MONTHS)
        export_prefix = f"zone{rng.choice('1aB')}/WS_{rng.pick([month], MONTHS):%b_%Y}"
        lines, headers = _generate_bill(rng, month)
        detail.setdefault(f"{export_prefix}_Detail.csv", []).extend(lines)
        abstract.setdefault(f"{export_prefix}_Abstract.csv", []).extend(headers)
    return {
        "sales_detail": _assign_row_positions(rng, detail),
        "sales_abstract": _assign_row_positions(rng, abstract),
    }


def _generate_policy_row(rng: RandomDataGenerator) -> dict:
    return {
        "storecode": rng.pick([10, 11, 20, 21, 30, 40, 50], [None]),
        "productcode": rng.pick(PRODUCTS, [None]),
        "minstock": rng.pick([2, 5, 20], [None, 0, -1], 0.2),
        "maxstock": rng.pick([3, 5, 25], [None, 0, -1], 0.2),
    }


def _generate_product_and_stock_tables(
    rng: RandomDataGenerator,
) -> dict[str, list[dict]]:
    def generate_lookup_rows(column, common_values, edge_cases):
        return [
            {
                "row_pos": position,
                "productcode": rng.pick(PRODUCTS, [None]),
                column: rng.pick(common_values, edge_cases, 0.2),
            }
            for position in rng.sample(range(99), 40)
        ]

    def generate_batch_row():
        expiry_dates = [
            "1/1/2023",
            "10/06/2023",
            "20/6/2023",
            "31/07/2023",
            "31/12/2024",
        ]
        return {
            "storecode": rng.pick([10, 11, 20, 21, 30, 40, 50], [None]),
            "storename": rng.pick(["Main Road"], EDGE_CASE_TEXTS),
            "alternatestorecode": rng.pick(
                ["2", "003", "HO"], [None, "RW", "Supplier", "MKWS"]
            ),
            "productcode": rng.pick([*PRODUCTS, 77], [None]),
            "productname": rng.pick(["Product"], EDGE_CASE_TEXTS),
            "expirydate": rng.pick(expiry_dates, INVALID_DATES),
            "stock": rng.pick([1, 4, 4, 12, 30], [None, 0, -40]),
            "itemcost": rng.money(),
        }

    batches = [generate_batch_row() for _ in range(300)]
    return {
        "product_labels": generate_lookup_rows(
            "mislabel", LABELS, [None, "", "OTC", "generic medicine"]
        ),
        "chronic_products": generate_lookup_rows(
            "acutechronic", ["Chronic", "Acute"], [None, "", "chronic"]
        ),
        "multivitamin_products": [
            {"productcode": code} for code in (9944, 9944, 3905, 3, None)
        ],
        "stock_policy": [
            {"row_pos": n, **_generate_policy_row(rng)}
            for n in rng.sample(range(999), 220)
        ],
        "batch_stock": batches + batches[:20],
    }


def _generate_ledger_cells(
    rng: RandomDataGenerator, layout: Layout
) -> list[str | None]:
    def generate_amount():
        return rng.pick(
            [str(rng.money() or 0), "7", "-0.5"], [None, *MALFORMED_NUMBERS], 0.03
        )

    cells = [rng.pick([""], [None]) for _ in range(23)]
    row_type = rng.pick(["header", "line", "line"], ["blank", "footer", "short"])
    if row_type == "blank":
        return cells[: rng.choice([0, 5])]
    cells[layout.rate] = generate_amount()
    cells[1] = rng.pick(
        ITEMS, [None, "Soap", "Salt_7", "Soap_12 ", "sopa_12", "Gone_5"], 0.06
    )
    if row_type == "footer":
        cells[1] = "Grand Total"
    if row_type == "header" or (row_type == "line" and layout.marker is None):
        day = rng.choice(
            [date(2023, 1, 2), date(2023, 2, 1), date(2023, 2, 28), date(1969, 3, 4)]
        )
        formatted_date = {
            "d-MMM-yy": rng.choice(
                [f"{day:%d-%b-%y}", f"{day.day}-{day:%b-%y}".upper()]
            ),
            "d/M/yy": f"{day.day}/{day:%m/%y}",
            "M/d/yy": f"{day.month}/{day:%d/%y}",
        }[layout.date_format]
        invalid_dates = [
            "",
            "30-Feb-23",
            "1-Foo-23",
            "1/1/2023",
            f"\ufeff\ufeff{formatted_date}",
        ]
        cells[0] = rng.pick([formatted_date], invalid_dates)
        parties = CUSTOMERS if layout.kind in ("invoice", "credit_note") else VENDORS
        cells[1] = rng.pick(
            parties, ["", "Grand Total", " CHEN SANTÉ", "Eko Trader", "Nobody"]
        )
        for index in filter(None, (layout.supplier, layout.reference, layout.number)):
            cells[index] = rng.pick(["N_1", "N-1", "N_2", "N_3"], EDGE_CASE_TEXTS, 0.15)
        for index in layout.adjustments:
            cells[index] = rng.pick(["", generate_amount()])
        if layout.marker is not None:
            cells[layout.marker] = cells[layout.marker] or " "
        if layout.service_rate is not None:
            cells[layout.service_rate] = generate_amount()
    return cells[:3] if row_type == "short" else cells


def _generate_accounting_tables(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    files = {
        f"{layout.name}/{name}.csv": [
            {"cells": _generate_ledger_cells(rng, layout)} for _ in range(num_rows)
        ]
        for layout in LAYOUTS
        for name, num_rows in (("long", 70), ("short", 15), ("tiny", 1))
    }
    files["sales_ab/stray.csv"] = files["sales_a"] = files["sales_a/short.csv"]
    names_by_kind = {
        "customer": CUSTOMERS,
        "tax_type": CUSTOMERS[:3],
        "vendor": VENDORS,
        "item": [*ITEMS, "Soap", "Salt_7", "Gone_5"],
    }
    entries = [
        (
            kind,
            rng.pick(names, [None, "", "Old name", "Older"], 0.3),
            str(rng.randrange(15)),
        )
        for kind, names in names_by_kind.items()
        for _ in range(6)
    ]
    entries += [
        (kind, name, str(rng.randrange(15)))
        for kind in names_by_kind
        for name in names_by_kind[kind]
    ]
    entries += [("item", "Gone_5", ""), ("item", "Older", None), ("", "No list", "1")]
    masters = [
        {
            "entry_no": entry_no,
            "master_kind": kind,
            "entry_name": name,
            "entry_value": value,
            "exported_on": rng.choice(MONTHS),
        }
        for entry_no, (kind, name, value) in enumerate(entries)
    ]
    rng.shuffle(masters)
    attempts = [
        {
            "attempt_id": attempt_id,
            "doc_kind": rng.choice(["bill", "invoice", "credit_note", "vendor_credit"]),
            "doc_number": rng.pick(
                ["N_1", "N-1", "N_2", "N-2", "N_3"], EDGE_CASE_TEXTS, 0.3
            ),
            "attempted_at": datetime(2023, 3, 12)
            + timedelta(minutes=30 * rng.randrange(8)),
            "http_status": rng.pick([None, 199, 300, 429, 500], [200, 299], 0.2),
            "response_body": rng.choice(EDGE_CASE_TEXTS),
        }
        for attempt_id in range(70)
    ]
    sheets = {
        f"sheets/{name}.xls": [
            {
                "vch_date": rng.choice([None, *MONTHS]),
                "particulars": rng.pick(CUSTOMERS, EDGE_CASE_TEXTS, 0.3),
                "vch_type": rng.choice([None, "Sales"]),
                "vch_no": rng.pick([None, ""], ["1", "2", "2 ", "a", "A", " "], 0.4),
                "debit": rng.choice([None, Decimal("5.50")]),
                "credit": rng.choice([None, Decimal("5.50")]),
            }
            for _ in range(num_rows)
        ]
        for name, num_rows in (("a", 40), ("b", 20), ("c", 6), ("d", 1))
    }
    return {
        "ledger_rows": _assign_row_positions(rng, files),
        "book_masters": masters,
        "posting_log": attempts + attempts[::5],
        "voucher_sheets": _assign_row_positions(rng, sheets),
    }


def _format_csv_line(cells: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(cells)
    return buffer.getvalue().replace("\n", " ").replace("\r", " ")


def _generate_text_file(
    rng: RandomDataGenerator, preamble: int, lines: list[str]
) -> bytes:
    preamble_lines = [
        rng.choice(["", '"Main Road, East"', ",,,"]) for _ in range(preamble)
    ]
    line_ending = rng.choice(["\n", "\r\n"])
    text = line_ending.join(preamble_lines + lines) + rng.choice(["", line_ending])
    return (rng.choice(["", "\ufeff"]) + text).encode()


def _generate_csv_with_header(
    rng: RandomDataGenerator, preamble: int, columns: list[str], rows: list[dict]
) -> bytes:
    output_columns = [
        name
        for name in [*columns, "extra"]
        if name != rng.choice(["tax", "maxstock", ""])
    ]
    rng.shuffle(output_columns)
    header = [
        rng.choice([name.upper(), f"{name[:3].title()} {name[3:]}"])
        for name in output_columns
    ]
    lines = [_format_csv_line(header)]
    for row in rows:
        cells = [
            rng.pick([row.get(name)], [*MALFORMED_NUMBERS, "20.75"], 0.01)
            for name in output_columns
        ]
        lines.append(
            _format_csv_line(rng.pick([cells], [[], cells[1:], [*cells, ""]], 0.05))
        )
    return _generate_text_file(rng, preamble, lines)


def make_zip(**members: bytes) -> bytes:
    """Build a ZIP archive with one CSV file per keyword argument."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for stem, content in members.items():
            archive.writestr(f"{stem}.csv", content)
    return buffer.getvalue()


def _generate_site_files(rng: RandomDataGenerator) -> dict[str, bytes]:
    def generate_report(bills, kind_index):
        rows = [row for bill in bills for row in bill[kind_index]]
        return _generate_csv_with_header(
            rng, 5, (DETAIL_COLUMNS, ABSTRACT_COLUMNS)[kind_index].names, rows
        )

    def generate_ledger_lines(num_rows):
        return [
            _format_csv_line(_generate_ledger_cells(rng, LAYOUTS[4]))
            for _ in range(num_rows)
        ]

    may_bills = [_generate_bill(rng, rng.pick([MONTHS[5]], MONTHS)) for _ in range(25)]
    files = {}
    for date_suffix in (
        "20230511",
        "20230601",
        "20230601_2",
        "20230601 again",
        "20230602",
        "20230231",
    ):
        bills = rng.sample(may_bills, 20)
        for kind_index, kind in enumerate(("detail", "abstract")):
            content = generate_report(bills, kind_index)
            valid_zip = make_zip(dump=content)
            invalid_zips = [
                valid_zip[:-9],
                valid_zip[:60] + bytes(20) + valid_zip[80:],
                make_zip(a=content, b=content),
                b"",
            ]
            files[f"dump/sales{kind}monthly_{date_suffix}.zip"] = rng.pick(
                [valid_zip], invalid_zips, 0.3
            )
    for month in MONTHS[1:5]:
        bills = [_generate_bill(rng, month) for _ in range(15)]
        files[f"history/WS_{month:%b_%Y}_Detail.csv"] = generate_report(bills, 0)
    for folder in ("masters", "masters/year=2023/05"):
        policy_rows = [_generate_policy_row(rng) for _ in range(20)]
        files[f"{folder}/allminmax.csv"] = _generate_csv_with_header(
            rng, 0, POLICY_COLUMNS.names, policy_rows
        )
    return files | {
        "dump/salesdetailmonthly_20230601.zip.tmp": make_zip(
            dump=generate_report(may_bills, 0)
        ),
        "dump/old/salesdetailmonthly_20230601.zip": make_zip(
            dump=generate_report(may_bills, 0)
        ),
        "history/old/WS_Mar_2023_Detail.csv": generate_report(may_bills, 0),
        "history/WS_Dec_2022_Detail.csv": _generate_text_file(rng, 3, []),
        "masters/notes.csv": b"StoreCode\n1\n",
        "ledgers/Purchases 50%+.csv": _generate_text_file(
            rng, 0, generate_ledger_lines(40)
        ),
        "ledgers/empty.csv": b"",
        "exports/Credits v1.0.csv": _generate_text_file(
            rng, 8, generate_ledger_lines(30)
        ),
        "exports/007 a=b [100%+].csv": _generate_text_file(
            rng, 8, generate_ledger_lines(5)
        ),
        "exports/only titles.csv": _generate_text_file(rng, 8, []),
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = RandomDataGenerator(seed)
    files = {"quiet site/read me.txt": b"nothing today"}
    for site in ("site1", "site é+2", "003"):
        files |= {
            f"{site}/{path}": content
            for path, content in _generate_site_files(rng).items()
        }
    landing_files = [
        {
            "file_path": path,
            "arrived_at": datetime(2023, 6, rng.choice([1, 2])),
            "file_bytes": content,
        }
        for path, content in files.items()
    ]
    return (
        _generate_sales_tables(rng)
        | _generate_product_and_stock_tables(rng)
        | _generate_accounting_tables(rng)
        | {"landing_files": landing_files}
    )
