"""Unit tests for the stock report business rules, using small hand-written datasets."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.helpers import make_df, make_bill_line, values
from tillbook.operators.sales.cleaning import clean_lines, typed_lines
from tillbook.operators.stock import levels, movement, supply
from tillbook.periods import Period

MAY = date(2023, 5, 1)


@pytest.fixture
def batches(spark):
    return lambda *rows: levels.filter_shop_batches(
        make_df(spark, "batch_stock", [make_bill_line(**row) for row in rows])
    )


@pytest.fixture
def policy(spark):
    def make_policy_df(levels_by_counter):
        rows = [
            make_bill_line(storecode=counter, minstock=min_stock, maxstock=max_stock)
            for counter, (min_stock, max_stock) in levels_by_counter.items()
        ]
        return make_df(spark, "stock_policy", rows)

    return make_policy_df


def test_movement_averages_over_months_with_sales(spark, batches):
    rows = [
        make_bill_line(billdate="1/2/2023", quantity=3, storecode=None, amount=0),
        make_bill_line(billdate="1/3/2023", quantity="0.9"),
        make_bill_line(billdate="1/4/2023", quantity=4),
        make_bill_line(billdate="1/4/2022", quantity=9),
        make_bill_line(alternatestorecode="HO"),
    ]
    lines_df = typed_lines(make_df(spark, "sales_detail", rows))
    movement_df = movement.compute_product_movement(
        lines_df, Period.months_until(MAY, 4)
    )
    assert values(movement_df) == [
        (7, 100, 3, None, 4, None, 2, Decimal("3.5"), "Moving")
    ]

    classified_df = movement.classify_stock_movement(
        batches({"stock": 1}, {"productcode": 8, "stock": 1}), movement_df
    )
    assert values(classified_df, "productcode", "nm_category") == [
        (8, "Non-Moving"),
        (100, "Moving"),
    ]


def test_stock_valuation_uses_per_batch_cost(batches):
    stock_df = batches(
        {"stock": 2, "itemcost": Decimal(10)},
        {"stock": 3, "itemcost": Decimal(20)},
        {"stock": 9, "itemcost": Decimal(99), "alternatestorecode": "RW"},
    )
    assert values(levels.compute_stock_valuation(stock_df), "stock", "costval") == [
        (5, 80)
    ]


def test_excess_stock_threshold_is_twice_max_stock(batches, policy):
    stock_df = batches(
        *(
            {"storecode": code, "stock": units}
            for code, units in enumerate([25, 20, 99])
        )
    )
    excess_df = levels.compute_excess_stock(stock_df, policy({0: (0, 10), 1: (2, 10)}))
    assert values(excess_df, "storecode", "excessstock", "mm_category") == [
        (0, 5, "MinMax"),
        (1, None, "MinMax"),
        (2, None, "Non-MinMax"),
    ]


def test_transfer_plan_allocates_largest_excess_to_largest_shortfall_first(
    batches, policy
):
    stock_df = batches({"storecode": 1, "stock": 12}, {"storecode": 2, "stock": 7})
    policy_df = policy(
        {1: (1, 1), 2: (1, 1), 3: (4, None), 4: (1, 6), 5: (3, 3), 6: (3, 3)}
    )
    transfers = values(
        supply.build_transfer_plan(stock_df, policy_df),
        "from_storecode",
        "to_storecode",
        "units",
    )
    assert transfers == [(1, 3, 4), (1, 4, 6), (2, 5, 3), (2, 6, 2)]


def test_expired_units_do_not_consume_later_demand(spark, batches):
    units_by_expiry = {"1/6/2023": 5, "20/6/2023": 30, "30/6/2023": 4, "10/7/2023": 50}
    stock_df = batches(
        *({"expirydate": day, "stock": units} for day, units in units_by_expiry.items())
    )
    one_unit_per_day_df = clean_lines(
        make_df(spark, "sales_detail", [make_bill_line(quantity=31)])
    )
    risk_df = levels.compute_expiry_risk(
        stock_df, one_unit_per_day_df, Period.months_until(MAY), date(2023, 6, 10)
    )
    expected = [(0, 0, 5), (10, 10, 20), (20, 4, 0), (30, 16, 34)]
    assert values(risk_df, "days_left", "sellable", "at_risk") == expected
