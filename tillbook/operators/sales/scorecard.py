"""Build the salesperson scorecard and a standalone report for each of its measure groups."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.measures import to_cents, to_money, total, sum_money
from tillbook.functions.retail import (
    billed_quantity,
    in_band,
    on_any_offer,
    on_scheme,
    pack_parts,
    salesperson,
    to_packs,
)
from tillbook.operators.relational import flag_members, lookup, share_buckets
from tillbook.operators.sales.cleaning import (
    BILL_KEY,
    get_new_customer_bills,
    sale_lines,
)
from tillbook.operators.sales.products import (
    ProductMasters,
    get_policy_products,
    with_label_flags,
    with_multivitamin_flag,
    with_policy_flag,
    with_product_class,
)
from tillbook.rules import ACUTE, CHRONIC, RETURN, ScorecardRules
from tillbook.schemas import (
    DATE,
    LONG,
    MONEY,
    PACKS,
    POSITION_COLUMNS,
    TEXT,
    make_schema,
)
from tillbook.workspace import materialize, run_concurrently

# Daily grouping keys per salesperson, at counter grain and at reporting-store grain.
COUNTER_DAY_KEY = ["billdate", "alternatestorecode", "storecode", "username"]
STORE_DAY_KEY = ["billdate", "alternatestorecode", "username"]
BILL_PRODUCT_KEY = ["billnumber", "productcode", "productname"]

# Columns required by the cohort measures: customer, product type and purchase month.
_PURCHASE_COLUMNS = ["customercode", "is_generic", "acutechronic", "month"]

RULES = ScorecardRules()


def _prepare_sale_lines(lines: DataFrame, rules: ScorecardRules) -> DataFrame:
    """Filter to sale lines and add the salesperson and integer amounts and quantities to sum."""
    return sale_lines(lines).withColumns(
        {
            "username": salesperson(),
            "quantity": billed_quantity(rules.offers),
            "cents": to_cents("amount"),
            "parts": pack_parts(rules.offers),
        }
    )


def _sum_sales(name: str, where: Column | None = None) -> Column:
    return to_money(total("cents", where)).alias(name)


class _Measure(NamedTuple):
    """A sum of ``cents`` or pack ``parts``, kept as an integer until the final aggregation."""

    name: str
    unit: str
    where: Column | None = None

    def subtotal(self) -> Column:
        return total(self.unit, self.where).alias(self.name)

    def of_lines(self) -> Column:
        return self._reported(total(self.unit, self.where))

    def of_subtotals(self) -> Column:
        return self._reported(total(self.name))

    def _reported(self, units: Column) -> Column:
        return (to_money if self.unit == "cents" else to_packs)(units).alias(self.name)


def _offer_measures(rules: ScorecardRules) -> list[_Measure]:
    return [
        _Measure("offersale", "cents", on_scheme(rules.offers)),
        _Measure("offerqty", "parts", on_any_offer(rules.offers)),
    ]


def _sales_and_pack_measures(prefix: str, flag: str) -> list[_Measure]:
    units = {"sale": "cents", "qty": "parts"}
    return [
        _Measure(prefix + suffix, unit, F.col(flag)) for suffix, unit in units.items()
    ]


def _category_measures(rules: ScorecardRules) -> list[_Measure]:
    return [
        measure
        for name in rules.categories
        for measure in _sales_and_pack_measures(name, f"is_{name}")
    ]


def _user_measures(rules: ScorecardRules) -> list[_Measure]:
    return [*_offer_measures(rules), *_category_measures(rules)]


def _mix_measures() -> list[_Measure]:
    off_policy = _Measure("nonminmaxsale", "cents", ~F.col("on_policy"))
    return [off_policy, *_sales_and_pack_measures("mv", "is_multivitamin")]


def _label_sale_lines(
    lines: DataFrame, labels: DataFrame, rules: ScorecardRules
) -> DataFrame:
    flag_rules = {f"is_{name}": rule for name, rule in rules.categories.items()}
    flag_rules |= {
        "is_generic": rules.generic,
        "over_the_counter": rules.over_the_counter,
    }
    return with_label_flags(_prepare_sale_lines(lines, rules), labels, flag_rules)


def _aggregate_by_bill(flagged: DataFrame, measures: list[_Measure]) -> DataFrame:
    all_measures = [
        _Measure("cents", "cents"),
        _Measure("quantity", "quantity"),
        *measures,
    ]
    return flagged.groupBy(*COUNTER_DAY_KEY, "billnumber").agg(
        *(measure.subtotal() for measure in all_measures)
    )


def _aggregate_by_day(flagged: DataFrame, measures: list[_Measure]) -> DataFrame:
    return flagged.groupBy(*COUNTER_DAY_KEY).agg(
        *(measure.of_lines() for measure in measures)
    )


def offer_sales(lines: DataFrame, rules: ScorecardRules = RULES) -> DataFrame:
    """Compute total packs, offer sales and offer packs per salesperson and day."""
    return _aggregate_by_day(
        _prepare_sale_lines(lines, rules),
        [_Measure("qty", "parts"), *_offer_measures(rules)],
    )


def compute_category_sales(
    lines: DataFrame, labels: DataFrame, rules: ScorecardRules = RULES
) -> DataFrame:
    """Compute sales and packs in each label category per salesperson and day."""
    return _aggregate_by_day(
        _label_sale_lines(lines, labels, rules), _category_measures(rules)
    )


def multivitamin_sales(
    lines: DataFrame, multivitamins: DataFrame, rules: ScorecardRules = RULES
) -> DataFrame:
    """Compute sales and packs of the listed multivitamins per salesperson and day."""
    flagged = with_multivitamin_flag(_prepare_sale_lines(lines, rules), multivitamins)
    return _aggregate_by_day(flagged, _sales_and_pack_measures("mv", "is_multivitamin"))


def minmax_sales(lines: DataFrame, policy: DataFrame) -> DataFrame:
    """Compute monthly sales per counter, split by whether the product is on its stocking policy."""
    on_policy = F.col("on_policy")
    # The policy table grows with the number of stores, so pre-aggregate by product before the join.
    products = _prepare_sale_lines(lines, RULES).groupBy(
        "month", "storecode", "productcode"
    )
    return (
        with_policy_flag(
            products.agg(F.sum("cents").alias("cents")), get_policy_products(policy)
        )
        .groupBy("month", "storecode")
        .agg(
            _sum_sales("amount"),
            _sum_sales("minmaxsale", on_policy),
            _sum_sales("nonminmaxsale", ~on_policy),
        )
    )


def _nullify_unless_new_customer(
    sale_lines: DataFrame, headers: DataFrame, *columns: str
) -> DataFrame:
    """Add ``is_new`` and null ``columns`` where it is false, so those rows collapse when grouped."""
    flagged = flag_members(
        sale_lines, get_new_customer_bills(headers), BILL_KEY, "is_new"
    )
    return flagged.withColumns(
        {name: F.when(F.col("is_new"), F.col(name)) for name in columns}
    )


def new_customer_sales(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute daily sales per salesperson, plus new-customer counts, bills and sales."""
    bills = (
        _nullify_unless_new_customer(
            _prepare_sale_lines(lines, RULES), headers, "billnumber", "customercode"
        )
        .groupBy(*COUNTER_DAY_KEY, "is_new", "billnumber", "customercode")
        .agg(F.sum("cents").alias("cents"))
    )
    return bills.groupBy(*COUNTER_DAY_KEY).agg(
        _sum_sales("amount"),
        F.count_distinct("billnumber").alias("newcustbill"),
        F.count_distinct("customercode").alias("newcustomers"),
        _sum_sales("newcustsale", F.col("is_new")),
    )


def _cohort_splits() -> list[tuple[str, str, str, Column]]:
    """Return (count column, sales column, input spend column, customer filter) for each split."""
    in_cohort = F.col("in_cohort")
    return [
        (
            "newcustgnrccat",
            "newcustgenericsale",
            "generic",
            F.col("customercode").isNotNull(),
        ),
        ("newchroniccust", "newchroniccustsale", "any", in_cohort),
        ("newacutecust", "newacutecustsale", "acute", ~in_cohort),
        ("newchronicgenrccust", "newchronicgenrccustsale", "generic", in_cohort),
    ]


def _aggregate_cohorts(new_customer_lines: DataFrame) -> DataFrame:
    """Split new customers by whether they bought a chronic product at any store in the same month."""
    cohort_key = ["month", "customercode"]
    cohort = new_customer_lines.filter(F.col("acutechronic") == CHRONIC)
    visits = new_customer_lines.groupBy(*COUNTER_DAY_KEY, *cohort_key).agg(
        total("cents").alias("any"),
        total("cents", F.col("is_generic")).alias("generic"),
        total("cents", F.col("acutechronic") == ACUTE).alias("acute"),
    )
    has_customer = F.col("customercode").isNotNull()
    measures = []
    for count_col, sales_col, spend_col, condition in _cohort_splits():
        measures.append(
            F.count_if(condition & has_customer & (F.col(spend_col) > 0)).alias(
                count_col
            )
        )
        measures.append(to_money(total(spend_col, condition)).alias(sales_col))
    return (
        flag_members(visits, cohort, cohort_key, "in_cohort")
        .groupBy(*COUNTER_DAY_KEY)
        .agg(*measures)
    )


def compute_chronic_cohort_sales(
    lines: DataFrame,
    headers: DataFrame,
    labels: DataFrame,
    chronic: DataFrame,
    rules: ScorecardRules = RULES,
) -> DataFrame:
    """Aggregate new generic, chronic, acute and chronic-generic customers by salesperson and day."""
    classified = with_product_class(_label_sale_lines(lines, labels, rules), chronic)
    spending = (
        _nullify_unless_new_customer(classified, headers, *_PURCHASE_COLUMNS, "cents")
        .groupBy(*COUNTER_DAY_KEY, *_PURCHASE_COLUMNS)
        .agg(F.sum("cents").alias("cents"))
    )
    return _aggregate_cohorts(materialize(spending, "new-customer-spending"))


def user_sales(
    lines: DataFrame,
    headers: DataFrame,
    labels: DataFrame,
    chronic: DataFrame,
    rules: ScorecardRules = RULES,
) -> DataFrame:
    """Compute daily totals per salesperson with new-customer, offer, category and cohort measures.

    No measure spans calendar months, so any set of complete months can be processed in one pass.
    """
    classified = with_product_class(_label_sale_lines(lines, labels, rules), chronic)
    daily_totals, new_customers = run_concurrently(
        lines.sparkSession,
        lambda: materialize(
            _aggregate_daily_totals(
                _aggregate_by_bill(classified, _user_measures(rules)), rules
            ),
            "totals",
        ),
        lambda: _aggregate_new_customers(classified, get_new_customer_bills(headers)),
    )
    return _with_new_customers(daily_totals, new_customers, rules)


def _aggregate_daily_totals(bills: DataFrame, rules: ScorecardRules) -> DataFrame:
    return bills.groupBy(*COUNTER_DAY_KEY).agg(
        _sum_sales("amount"),
        F.count("billnumber").alias("billnumber"),
        total("quantity").alias("quantity"),
        *(measure.of_subtotals() for measure in _user_measures(rules)),
    )


def _aggregate_new_customers(classified: DataFrame, new_bills: DataFrame) -> DataFrame:
    """Aggregate new-customer lines, materializing them because they are few and read three times."""
    projected = classified.select(
        *COUNTER_DAY_KEY, *_PURCHASE_COLUMNS, "billnumber", "cents"
    )
    new_customer_lines = materialize(
        lookup(projected, new_bills, BILL_KEY, "left_semi"), "new-lines"
    )
    totals = new_customer_lines.groupBy(*COUNTER_DAY_KEY).agg(
        F.count_distinct("billnumber").alias("newcustbill"), _sum_sales("newcustsale")
    )
    return totals.join(_aggregate_cohorts(new_customer_lines), COUNTER_DAY_KEY)


def _with_new_customers(
    daily_totals: DataFrame, new_customers: DataFrame, rules: ScorecardRules
) -> DataFrame:
    """Left-join new-customer measures, fill nulls with zero and apply the scorecard column order."""
    report = daily_totals.join(new_customers, COUNTER_DAY_KEY, "left").fillna(0)
    return report.select(
        sorted(report.columns, key=scorecard_schema(rules).names.index)
    )


def bill_size_mix(
    lines: DataFrame,
    policy: DataFrame,
    multivitamins: DataFrame,
    rules: ScorecardRules = RULES,
) -> DataFrame:
    """Count each salesperson's daily bills by size band, and sum off-policy and multivitamin sales.

    Bills are totalled per counter but counted by distinct bill number, so a number used by two
    counters of the same store counts once per band.
    """
    flagged = with_multivitamin_flag(_prepare_sale_lines(lines, rules), multivitamins)
    flagged = with_policy_flag(flagged, get_policy_products(policy))
    return _aggregate_size_mix(_aggregate_by_bill(flagged, _mix_measures()), rules)


def _aggregate_size_mix(bills: DataFrame, rules: ScorecardRules) -> DataFrame:
    store_bills = bills.groupBy(*STORE_DAY_KEY, "billnumber").agg(
        *(F.sum(measure.name).alias(measure.name) for measure in _mix_measures()),
        *(F.max(in_band("cents", band)).alias(band.name) for band in rules.bands),
    )
    has_bill_number = F.col("billnumber").isNotNull()
    return store_bills.groupBy(*STORE_DAY_KEY).agg(
        *(measure.of_subtotals() for measure in _mix_measures()),
        *(
            F.count_if(has_bill_number & F.col(band.name)).alias(band.name)
            for band in rules.bands
        ),
    )


def join_sales_and_mix(sales: DataFrame, mix: DataFrame) -> DataFrame:
    """Join user sales to the bill size mix. Store-level mix measures repeat for each counter."""
    return sales.join(mix, STORE_DAY_KEY, "left").select(
        *sales.columns, *mix.drop(*STORE_DAY_KEY).columns
    )


class ScorecardInputs(NamedTuple):
    """Cleaned scorecard inputs, prepared once for reuse. ``lines`` includes product attributes."""

    lines: DataFrame
    new_bills: DataFrame
    stocked: DataFrame


def prepare_inputs(
    lines: DataFrame,
    headers: DataFrame,
    masters: ProductMasters,
    rules: ScorecardRules = RULES,
) -> ScorecardInputs:
    """Enrich and materialize the scorecard inputs.

    Co-bucketed lines and headers are not materialized, so they can be joined without a shuffle.
    """
    is_co_bucketed = share_buckets(lines, headers, BILL_KEY)

    def materialize_if_needed(df: DataFrame, label: str) -> DataFrame:
        return df if is_co_bucketed else materialize(df, label)

    def enrich_lines() -> DataFrame:
        classified = with_product_class(
            _label_sale_lines(lines, masters.labels, rules), masters.chronic
        )
        flagged = with_multivitamin_flag(classified, masters.multivitamins)
        unused_columns = (
            "billtime",
            "billhour",
            "billseries",
            "salesmanname",
            "customername",
            "batch",
        )
        return materialize_if_needed(
            flagged.drop(*unused_columns, "department", "tax"), "enriched-lines"
        )

    prepared = run_concurrently(
        lines.sparkSession,
        enrich_lines,
        lambda: materialize_if_needed(get_new_customer_bills(headers), "new-bills"),
        lambda: materialize(get_policy_products(masters.policy), "stocked-products"),
    )
    return ScorecardInputs(*prepared)


def build_scorecard_from_inputs(
    inputs: ScorecardInputs, rules: ScorecardRules = RULES
) -> DataFrame:
    """Build the scorecard from prepared inputs, reusing one bill table for totals and size mix."""

    def aggregate_bills() -> DataFrame:
        flagged = with_policy_flag(inputs.lines, inputs.stocked)
        bills = materialize(
            _aggregate_by_bill(flagged, [*_user_measures(rules), *_mix_measures()]),
            "bills",
        )
        return _aggregate_daily_totals(bills, rules).join(
            _aggregate_size_mix(bills, rules), STORE_DAY_KEY
        )

    compute_new_customers = partial(
        _aggregate_new_customers, inputs.lines, inputs.new_bills
    )
    daily_totals, new_customers = run_concurrently(
        inputs.lines.sparkSession, aggregate_bills, compute_new_customers
    )
    return _with_new_customers(daily_totals, new_customers, rules)


def build_scorecard(
    lines: DataFrame,
    headers: DataFrame,
    masters: ProductMasters,
    rules: ScorecardRules = RULES,
) -> DataFrame:
    """Compute all scorecard measures per salesperson, counter and day."""
    return build_scorecard_from_inputs(
        prepare_inputs(lines, headers, masters, rules), rules
    )


def select_user_sales(scorecard: DataFrame, rules: ScorecardRules = RULES) -> DataFrame:
    """Select the :func:`user_sales` columns from a scorecard."""
    return scorecard.drop(
        "nonminmaxsale", "mvsale", "mvqty", *(band.name for band in rules.bands)
    )


def scorecard_schema(rules: ScorecardRules = RULES) -> StructType:
    """Return the output schema of :func:`build_scorecard`, for reading a published scorecard."""
    columns = {
        "billdate": DATE,
        "alternatestorecode": LONG,
        "storecode": LONG,
        "username": TEXT,
    }
    columns |= {"amount": MONEY, "billnumber": LONG, "quantity": LONG}
    columns |= {"newcustbill": LONG, "newcustsale": MONEY}
    for prefix in ("offer", *rules.categories):
        columns |= {f"{prefix}sale": MONEY, f"{prefix}qty": PACKS}
    for count_col, sales_col, _, _ in _cohort_splits():
        columns |= {count_col: LONG, sales_col: MONEY}
    columns |= {"nonminmaxsale": MONEY, "mvsale": MONEY, "mvqty": PACKS}
    return make_schema(**columns, **{band.name: LONG for band in rules.bands})


def offer_otc_extract(
    lines: DataFrame, labels: DataFrame, rules: ScorecardRules = RULES
) -> DataFrame:
    """Return every sale line, with offer and OTC amounts and packs populated where applicable."""
    return build_extract_from_enriched(_label_sale_lines(lines, labels, rules), rules)


def build_extract_from_enriched(
    enriched: DataFrame, rules: ScorecardRules = RULES
) -> DataFrame:
    """Build the :func:`offer_otc_extract` output from :func:`prepare_inputs` lines."""
    amount, packs = F.col("amount"), to_packs("parts")
    return enriched.select(
        *POSITION_COLUMNS,
        *STORE_DAY_KEY,
        *BILL_PRODUCT_KEY,
        "quantity",
        "amount",
        F.when(on_any_offer(rules.offers), packs).alias("offerqty"),
        F.when(on_scheme(rules.offers), amount).alias("offersale"),
        F.when(F.col("over_the_counter"), amount).alias("otcsale"),
        F.when(F.col("over_the_counter"), packs).alias("otcqty"),
        "costofsale",
        "basevalue",
    )


def returns_summary(lines: DataFrame) -> DataFrame:
    """Count return bills and sum their amounts per salesperson and day, keeping the source sign."""
    return (
        lines.filter(F.col("billseries") == RETURN)
        .groupBy("billdate", "alternatestorecode", salesperson().alias("salesmanname"))
        .agg(
            F.count_distinct("billnumber").alias("billnumber"),
            sum_money("amount").alias("amount"),
        )
    )


def bill_product_costs(lines: DataFrame) -> DataFrame:
    """Sum sales, pre-tax value and cost per bill and product.

    Lines missing a bill number, product code, product name or department are dropped.
    """
    required_columns = [*BILL_PRODUCT_KEY, "department"]
    return (
        _prepare_sale_lines(lines.dropna(subset=required_columns), RULES)
        .groupBy(*COUNTER_DAY_KEY, *required_columns)
        .agg(
            *(
                sum_money(name).alias(name)
                for name in ("amount", "basevalue", "costofsale")
            )
        )
    )


def bill_product_offers(
    lines: DataFrame, headers: DataFrame, rules: ScorecardRules = RULES
) -> DataFrame:
    """Compute offer and new-customer measures per bill and product.

    Lines missing a bill number, product code or product name are dropped.
    """
    measures = [
        _Measure("amount", "cents"),
        _Measure("qty", "parts"),
        *_offer_measures(rules),
    ]
    products = (
        _prepare_sale_lines(lines.dropna(subset=BILL_PRODUCT_KEY), rules)
        .groupBy(*COUNTER_DAY_KEY, *BILL_PRODUCT_KEY)
        .agg(*(measure.of_lines() for measure in measures))
    )
    is_new = F.col("is_new")
    return flag_members(
        products, get_new_customer_bills(headers), BILL_KEY, "is_new"
    ).select(
        *products.columns,
        F.when(is_new, 1).cast("long").alias("newcustbill"),
        F.when(is_new, F.col("amount")).otherwise(0).alias("newcustsale"),
    )
