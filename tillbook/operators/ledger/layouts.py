"""Column layouts for each kind of ledger export, and the account IDs used in documents."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

INVOICE = "invoice"
BILL = "bill"
CREDIT_NOTE = "credit_note"
VENDOR_CREDIT = "vendor_credit"

# These kinds reference a vendor and have tax slabs; the others reference a customer.
PURCHASE_KINDS = (BILL, VENDOR_CREDIT)
# These kinds decrease a party's balance; the others increase it.
CREDIT_KINDS = (CREDIT_NOTE, VENDOR_CREDIT)

# Common to all layouts. The name cell holds the party on a header row and the item on a line row.
DATE_CELL = 0
NAME_CELL = 1
FOOTER_NAME = "Grand Total"

# Tax rates in percent. A purchased item's name has its rate as the second "_"-separated part.
TAX_SLABS = (0, 5, 12, 18, 28)


@dataclass(frozen=True)
class Layout:
    """Zero-based cell positions for the exports in the folder ``name``.

    Attributes:
        marker: A row is a header if this cell is non-empty. If ``None``, every row is a header.
        adjustments: Header cells that sum to the document's rounding adjustment.
        caption: Whether the file's first row holds column titles.
        service_rate: Set for service ledgers. All their lines bill the same service item, and the
            header is also the first line item, with its rate in this cell.
        reference: The invoice number on a credit note, or the tax number on a vendor credit.
        tax_type_by_party: Look up the party's tax registration instead of using the default.
        byte_order_marks: Whether a BOM may precede a date, as happens in concatenated exports.
    """

    name: str
    kind: str
    marker: int | None
    number: int
    rate: int
    adjustments: tuple[int, ...] = ()
    date_format: str = "d-MMM-yy"
    caption: bool = False
    service_rate: int | None = None
    reference: int | None = None
    supplier: int | None = None
    tax_type_by_party: bool = False
    byte_order_marks: bool = False


SALES = (
    Layout("sales_a", INVOICE, marker=3, number=3, rate=8, adjustments=(17,)),
    Layout("sales_b", INVOICE, marker=4, number=4, rate=7, adjustments=(16,)),
)
FLAT_SERVICES = (
    Layout(
        "service_flat",
        INVOICE,
        marker=None,
        number=4,
        rate=14,
        adjustments=(17,),
        service_rate=14,
    ),
)
SERVICES = (
    Layout(
        "service_lines",
        INVOICE,
        marker=3,
        number=3,
        rate=8,
        adjustments=(17,),
        date_format="M/d/yy",
        service_rate=9,
        byte_order_marks=True,
    ),
)
PURCHASES = (
    Layout(
        "purchase_a", BILL, marker=4, number=3, rate=8, adjustments=(16, 20), supplier=2
    ),
    Layout(
        "purchase_b", BILL, marker=4, number=5, rate=8, adjustments=(16,), supplier=2
    ),
    Layout(
        "purchase_c", BILL, marker=4, number=5, rate=8, adjustments=(16, 20), supplier=2
    ),
)
SALES_RETURNS = (
    Layout(
        "credit_a",
        CREDIT_NOTE,
        marker=2,
        number=2,
        rate=12,
        adjustments=(17,),
        date_format="d/M/yy",
        caption=True,
        reference=3,
        tax_type_by_party=True,
    ),
    Layout(
        "credit_b",
        CREDIT_NOTE,
        marker=2,
        number=2,
        rate=12,
        adjustments=(21,),
        reference=3,
    ),
    Layout(
        "credit_c",
        CREDIT_NOTE,
        marker=4,
        number=4,
        rate=10,
        adjustments=(17,),
        caption=True,
        reference=5,
        tax_type_by_party=True,
    ),
)
DEBIT_NOTES = (
    Layout(
        "debit_a", VENDOR_CREDIT, marker=2, number=2, rate=7, caption=True, reference=3
    ),
    Layout("debit_b", VENDOR_CREDIT, marker=2, number=2, rate=12, reference=3),
)
LAYOUTS = SALES + FLAT_SERVICES + SERVICES + PURCHASES + SALES_RETURNS + DEBIT_NOTES


@dataclass(frozen=True)
class Accounts:
    """The company's accounting IDs and codes. The default IDs are readable placeholders."""

    place_of_supply: str = "24"
    service_item_id: str = "service"
    purchase_account_id: str = "purchases"
    default_tax_type: str = "registered"
    tax_ids: Mapping[int, str] = field(
        default_factory=lambda: {slab: f"tax_{slab}" for slab in TAX_SLABS}
    )
