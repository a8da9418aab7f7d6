"""Column expressions that apply the business rules in :mod:`tillbook.rules` to bill lines."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.text import all_of, as_column, contains_any, parse_digits
from tillbook.rules import (
    UNNAMED_SALESPERSON,
    WALK_IN_CUSTOMER,
    Band,
    LabelRule,
    OfferRules,
    StoreRules,
)
from tillbook.schemas import PACKS

OPENING_HOUR = 8
CLOSING_HOUR = 23
HOUR_BUCKETS = (
    f"Before {OPENING_HOUR}",
    *(f"{hour}-{hour + 1} hr" for hour in range(OPENING_HOUR, CLOSING_HOUR)),
    f"After {CLOSING_HOUR}",
)

# Pack quantities are fractional, so they are summed as fixed-point integers with this scale factor.
PARTS_PER_PACK = 10**PACKS.scale


def store_number(code: Column | str, stores: StoreRules = StoreRules()) -> Column:
    """Map a store code to its reporting store number; null for excluded or invalid codes."""
    code = as_column(code)
    number = F.when(code.isin(*stores.excluded), F.lit(None).cast("long"))
    for alias, store in stores.aliases.items():
        number = number.when(code == alias, store)
    return number.otherwise(parse_digits(code))


def salesperson() -> Column:
    return F.coalesce("salesmanname", F.lit(UNNAMED_SALESPERSON))


def is_known_customer() -> Column:
    """Check that the customer code is neither null nor the shared walk-in code."""
    code = F.col("customercode")
    return code.isNotNull() & (code != WALK_IN_CUSTOMER)


def has_label(rule: LabelRule) -> Column:
    label = F.col("mislabel")
    return (label.isNotNull() & label.isin(*rule.equals)) | contains_any(
        label, rule.contains
    )


def on_scheme(offers: OfferRules) -> Column:
    """Check whether a line's amount counts towards offer sales."""
    is_eligible = F.col("productcode").isin(*offers.scheme_products)
    return is_eligible & contains_any("promotionname", [offers.scheme])


def on_any_offer(offers: OfferRules) -> Column:
    """Check whether a line's quantity counts towards the offer quantity."""
    is_eligible = F.col("productcode").isin(*offers.discount_products)
    return on_scheme(offers) | (
        is_eligible & contains_any("promotionname", [offers.discount])
    )


def billed_quantity(offers: OfferRules) -> Column:
    """Return a line's quantity, or zero for fee products."""
    return F.when(F.col("productcode").isin(*offers.fee_products), 0).otherwise(
        F.col("quantity")
    )


def pack_parts(offers: OfferRules) -> Column:
    """Return a line's pack-adjusted quantity as an integer scaled by ``PARTS_PER_PACK``."""
    scaled_qty = billed_quantity(offers) * PARTS_PER_PACK
    in_scheme = contains_any("promotionname", [offers.scheme])
    adjusted_qty = scaled_qty
    for product_code, pack_size in offers.pack_sizes.items():
        scaled_packs = F.round(scaled_qty.cast("decimal(20,0)") / pack_size).cast(
            "long"
        )
        is_pack_sale = (F.col("productcode") == product_code) & in_scheme
        adjusted_qty = F.when(is_pack_sale, scaled_packs).otherwise(adjusted_qty)
    return adjusted_qty


def to_packs(parts: Column | str) -> Column:
    return (as_column(parts) * F.lit(1 / Decimal(PARTS_PER_PACK))).cast(PACKS)


def in_band(cents: Column | str, band: Band) -> Column:
    cents = as_column(cents)
    conditions = []
    if band.low is not None:
        conditions.append(
            cents >= band.low * 100 if band.include_low else cents > band.low * 100
        )
    if band.high is not None:
        conditions.append(
            cents <= band.high * 100 if band.include_high else cents < band.high * 100
        )
    return all_of(conditions)


def hour_bucket_order(hour: Column | str) -> Column:
    """Return the one-based position of an hour's bucket in ``HOUR_BUCKETS``."""
    hour = as_column(hour)
    return F.when(hour < OPENING_HOUR, 1).otherwise(hour - OPENING_HOUR + 2)


def hour_bucket_label(position: Column | str) -> Column:
    return F.get(F.lit(list(HOUR_BUCKETS)), as_column(position) - 1)
