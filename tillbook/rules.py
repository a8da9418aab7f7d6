"""Business rules for the sales reports. Defaults match the retail chain and can be overridden."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal

# Codes entered at the point of sale.
SALE = "SC"
RETURN = "SR"
NEW_CUSTOMER = "NEW"
WALK_IN_CUSTOMER = 1
HEAD_OFFICE = 1

# Placeholder shown in reports for lines without a salesperson.
UNNAMED_SALESPERSON = "0"

# Classes in the chronic product list. Unlisted products default to acute.
CHRONIC = "Chronic"
ACUTE = "Acute"


@dataclass(frozen=True)
class StoreRules:
    """Numeric aliases and deliberate exclusions for non-numeric reporting store codes."""

    aliases: Mapping[str, int] = field(default_factory=lambda: {"HO": HEAD_OFFICE})
    excluded: tuple[str, ...] = ("MKWS",)


@dataclass(frozen=True)
class LabelRule:
    """Matches a category label that equals one of ``equals`` or contains one of ``contains``."""

    equals: tuple[str, ...] = ()
    contains: tuple[str, ...] = ()


@dataclass(frozen=True)
class OfferRules:
    """Rules for identifying offer lines and counting their quantities.

    Scheme products are on offer when the promotion name contains ``scheme``; those in
    ``pack_sizes`` are then counted in packs. Discount products add to the offer quantity only.
    Fees are included in amounts but excluded from quantities.
    """

    scheme: str = "SCHEME"
    scheme_products: tuple[int, ...] = (
        9944,
        4535,
        15828,
        18686,
        18746,
        18542,
        18707,
        9947,
    )
    pack_sizes: Mapping[int, int] = field(
        default_factory=lambda: {9944: 5, 9947: 5, 15828: 2}
    )
    discount: str = "Disc 2 Perc"
    discount_products: tuple[int, ...] = (18542,)
    fee_products: tuple[int, ...] = (3905,)


@dataclass(frozen=True)
class Band:
    """A range of bill totals. Bounds are exclusive by default; ``None`` means unbounded."""

    name: str
    low: int | Decimal | None = None
    high: int | Decimal | None = None
    include_low: bool = False
    include_high: bool = False


GENERIC = LabelRule(contains=("Generic", "Private"))

# Scorecard categories, keyed by column prefix. The overlap between them is intentional.
CATEGORIES = {
    "gen": GENERIC,
    "brandedotc": LabelRule(equals=("Branded OTC",)),
    "genotc": LabelRule(equals=("Generic OTC",)),
    "genmed": LabelRule(equals=("Generic Medicine", "Private Label")),
    "brndmed": LabelRule(equals=("Branded Direct Medicine", "Branded Medicine")),
    "otc": LabelRule(contains=("OTC",)),
}

# Bill size bands. A bill of exactly 150 or 500 is in none of them.
BANDS = (
    Band("less150bill", high=150),
    Band("less300bill", low=150, high=300, include_high=True),
    Band("less500bill", low=300, high=500),
    Band("gret500bill", low=500),
)


@dataclass(frozen=True)
class ScorecardRules:
    offers: OfferRules = OfferRules()
    categories: Mapping[str, LabelRule] = field(
        default_factory=lambda: dict(CATEGORIES)
    )
    generic: LabelRule = GENERIC
    over_the_counter: LabelRule = CATEGORIES["otc"]
    bands: tuple[Band, ...] = BANDS


@dataclass(frozen=True)
class RepeatRules:
    """Rules for repeat customers: those seen in the previous ``lookback_months`` calendar months.

    The generic labels differ from the scorecard's: note the plural "Private Labels".
    """

    lookback_months: int = 3
    generic: LabelRule = LabelRule(equals=("Generic Medicine", "Private Labels"))
