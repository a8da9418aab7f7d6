"""Unit tests for the sales report business rules, using small hand-written datasets."""

from __future__ import annotations

import itertools
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tests.helpers import make_df, make_bill_line, values
from tillbook.operators.sales import audit, baskets, hourly, repeat, scorecard, trends
from tillbook.operators.sales.cleaning import (
    clean_lines,
    get_rejected_lines,
    filter_valid_headers,
)
from tillbook.operators.sales.products import ProductMasters
from tillbook.periods import Period
from tillbook.rules import Band, LabelRule, OfferRules, RepeatRules, ScorecardRules


@pytest.fixture
def lines(spark):
    return lambda *rows: clean_lines(make_df(spark, "sales_detail", rows))


@pytest.fixture
def headers(spark):
    return lambda *rows: filter_valid_headers(make_df(spark, "sales_abstract", rows))


@pytest.fixture(scope="module")
def masters(spark):
    """Product 100 is an acute generic that is listed twice, and 200 is a chronic brand."""
    labels = [
        (100, "Generic Medicine"),
        (100, "Branded OTC"),
        (200, "Branded Medicine"),
    ]
    return ProductMasters(
        make_df(
            spark,
            "product_labels",
            [{"productcode": code, "mislabel": label} for code, label in labels],
        ),
        make_df(
            spark, "chronic_products", [{"productcode": 200, "acutechronic": "Chronic"}]
        ),
        make_df(spark, "multivitamin_products", []),
        make_df(spark, "stock_policy", []),
    )


def test_each_line_is_valid_or_rejected_with_first_failure_reason(spark):
    rows = [
        make_bill_line(alternatestorecode="HO", quantity="-2.9"),
        make_bill_line(alternatestorecode="MKWS", storecode=None),
        make_bill_line(alternatestorecode="MKWS", billseries="ST"),
        make_bill_line(alternatestorecode=" 7"),
        make_bill_line(billseries=None, billdate=""),
        make_bill_line(billdate="31/04/2023"),
    ]
    raw_df = make_df(spark, "sales_detail", rows)
    assert values(clean_lines(raw_df), "row_pos", "alternatestorecode", "quantity") == [
        (1, 1, -2)
    ]
    reasons = [
        "missing_store",
        "excluded_store",
        "bad_store",
        "other_series",
        "bad_date",
    ]
    assert values(get_rejected_lines(raw_df), "row_pos", "reason") == list(
        enumerate(reasons, 2)
    )


def test_period_filter_is_inclusive_and_excludes_months_with_same_suffix(spark):
    days = ["1/1/2023", "02/01/2023", "31/1/2023", "15/11/2023", "1/2/2023"]
    raw_df = make_df(
        spark, "sales_detail", [make_bill_line(billdate=day) for day in days]
    )
    filtered_df = clean_lines(raw_df, Period(date(2023, 1, 2), date(2023, 1, 31)))
    assert values(filtered_df, "row_pos") == [(2,), (3,)]


def test_offer_extract_applies_promotion_pack_size_and_fee_rules(lines, masters):
    sales_df = lines(
        make_bill_line(productcode=9944, quantity=11, promotionname="BIG SCHEME"),
        make_bill_line(productcode=9944, quantity=11, promotionname="big scheme"),
        make_bill_line(productcode=18542, quantity=3, promotionname="Disc 2 Perc"),
        make_bill_line(productcode=3905, quantity=None),
        make_bill_line(quantity=3905),
    )
    extract_df = scorecard.offer_otc_extract(sales_df, masters.labels)
    assert values(extract_df, "row_pos", "quantity", "offerqty", "offersale") == [
        (1, 11, Decimal("2.2"), 10),
        (2, 11, None, None),
        (3, 3, 3, None),
        (4, 0, None, None),
        (5, 3905, None, None),
    ]


def test_duplicate_product_counts_once_under_first_label(lines, masters):
    report_df = scorecard.compute_category_sales(
        lines(make_bill_line()), masters.labels
    )
    assert values(report_df, "gensale", "genmedsale", "otcsale") == [(10, 10, 0)]


def test_chronic_cohort_spans_stores_but_not_months(lines, headers, masters):
    rows = [
        make_bill_line(billdate="1/5/2023", productcode=200, storecode=80),
        make_bill_line(billdate="9/5/2023"),
        make_bill_line(billdate="1/6/2023"),
    ]
    report_df = scorecard.compute_chronic_cohort_sales(
        lines(*rows), headers(*rows), masters.labels, masters.chronic
    )
    cohort_counts = values(
        report_df, "billdate", "newchroniccust", "newacutecust", "newchronicgenrccust"
    )
    assert [row[1:] for row in cohort_counts] == [(1, 0, 0), (1, 0, 1), (0, 1, 0)]


def test_header_join_uses_first_valid_header_without_fan_out(lines, headers):
    old_customer_header = make_bill_line(newcustomertype="OLD")
    headers_df = headers(
        old_customer_header | {"storename": ""},
        make_bill_line(),
        make_bill_line(),
        old_customer_header,
    )
    report_df = scorecard.new_customer_sales(
        lines(make_bill_line(), make_bill_line(billnumber="2")), headers_df
    )
    assert values(report_df, "amount", "newcustbill", "newcustsale") == [(20, 1, 10)]


def test_bill_size_bands_exclude_totals_of_exactly_150_or_500(lines, masters):
    totals = ["149.99", 150, 300, "300.01", 500, "500.01"]
    sales_df = lines(
        *(make_bill_line(billnumber=str(total), amount=total) for total in totals)
    )
    size_mix_df = scorecard.bill_size_mix(
        sales_df, masters.policy, masters.multivitamins
    )
    assert values(
        size_mix_df, "less150bill", "less300bill", "less500bill", "gret500bill"
    ) == [(1, 1, 1, 1)]


def test_custom_rules_change_scorecard_schema_and_values(lines, headers, masters):
    rules = ScorecardRules(
        offers=OfferRules(scheme="SALE", scheme_products=(100,), pack_sizes={100: 3}),
        categories={"medicine": LabelRule(contains=("Medicine",))},
        bands=(Band("from10", low=10, include_low=True),),
    )
    scorecard_df = scorecard.build_scorecard(
        lines(make_bill_line(promotionname="SALE")), headers(), masters, rules
    )
    assert values(scorecard_df, "offerqty", "medicinesale", "from10") == [
        (Decimal("0.3333"), 10, 1)
    ]
    assert (
        scorecard_df.schema.simpleString()
        == scorecard.scorecard_schema(rules).simpleString()
    )


def test_repeat_customer_requires_same_store_visit_in_prior_three_months(
    lines, masters
):
    history_rows = [
        make_bill_line(customercode=1, billdate="1/1/2023"),
        make_bill_line(customercode=2, billdate="31/12/2022"),
        make_bill_line(customercode=3, billdate="1/4/2023"),
        make_bill_line(customercode=4, billdate="1/3/2023", alternatestorecode="8"),
        make_bill_line(customercode=5, billdate="1/3/2023", salesmanname=None),
        make_bill_line(customercode=9, billdate="1/2/2023"),
    ]
    april_rows = [
        make_bill_line(
            customercode=code,
            billdate="30/4/2023",
            amount=10**code,
            billnumber=bill_number,
        )
        for code in range(1, 6)
        for bill_number in "12"
    ]
    report_df = repeat.repeat_customers(
        lines(*history_rows, *april_rows), masters.labels
    )
    last_day_df = report_df.filter("billdate = '2023-04-30'")
    assert values(last_day_df, "repeatbills", "repeatsale", "repeatgenericsale") == [
        (1, 20, 20)
    ]


def test_excludes_months_with_incomplete_lookback_window(lines, masters):
    sales_df = lines(
        *(make_bill_line(billdate=f"1/{month}/2023") for month in (1, 3, 4, 5))
    )
    assert repeat.repeat_customers(sales_df, masters.labels).isEmpty()
    short_lookback_df = repeat.repeat_customers(
        sales_df, masters.labels, RepeatRules(lookback_months=2)
    )
    assert values(short_lookback_df, "month") == [(date(2023, 5, 1),)]


def test_hourly_sales_covers_every_store_trading_day_and_hour(lines):
    sales_df = lines(
        make_bill_line(),
        make_bill_line(
            alternatestorecode="8", billdate="12/5/2023", billseries="SR", amount=-3
        ),
        make_bill_line(alternatestorecode="9", billdate="13/5/2023", billtime="noon"),
    )
    amounts = [amount for (amount,) in values(hourly.hourly_sales(sales_df), "amount")]
    assert (len(amounts), sum(amounts)) == (2 * 2 * 17, 7)


def test_customer_stays_active_for_28_days(lines):
    sales_df = lines(
        make_bill_line(billdate="1/5/2023"),
        make_bill_line(billdate="28/5/2023", customercode=1),
        make_bill_line(billdate="29/5/2023", customercode=None),
    )
    daily_counts = values(
        trends.compute_rolling_store_sales(sales_df), "billdate", "customers_28d"
    )
    assert [active_count for _, active_count in daily_counts] == [1, 1, 0]


def test_outlier_bill_number_produces_single_gap_range(spark):
    bill_numbers = ["1", "0002", "5", "9" * 18]
    raw_df = make_df(
        spark,
        "sales_abstract",
        [make_bill_line(billnumber=number) for number in bill_numbers],
    )
    assert values(audit.find_bill_number_gaps(raw_df), "gap_start", "gap_end") == [
        (3, 4),
        (6, 10**18 - 2),
    ]


def test_frequent_itemsets_do_not_truncate_large_baskets(lines):
    bills = [
        range(3000),
        range(0, 900, 9),
        range(0, 1400, 14),
        [0, 126, 252, 378, 5],
        [5, 126],
    ]
    rows = [
        make_bill_line(billnumber=str(i), productcode=code)
        for i, bill in enumerate(bills)
        for code in bill
    ]
    item_counts = Counter(code for bill in bills for code in bill)
    itemset_counts = Counter(
        ",".join(map(str, itemset))
        for bill in bills
        for size in (2, 3, 4)
        for itemset in itertools.combinations(
            sorted(code for code in bill if item_counts[code] >= 3), size
        )
    )
    expected = sorted(
        (itemset, count) for itemset, count in itemset_counts.items() if count >= 3
    )
    assert (
        values(baskets.find_frequent_itemsets(lines(*rows)), "products", "baskets")
        == expected
    )

    pair_counts = Counter(
        pair
        for bill in bills
        for pair in itertools.combinations(
            sorted(code for code in bill if item_counts[code] >= 2), 2
        )
    )
    frequent_pairs_df = baskets.find_frequent_pairs(
        baskets.count_distinct_baskets(lines(*rows)), min_baskets=2
    )
    assert values(frequent_pairs_df) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 2
    )
