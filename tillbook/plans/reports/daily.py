"""Daily pipeline that ingests site files and publishes the month's reports."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import MAXYEAR, date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.dates import among
from tillbook.functions.measures import sum_money
from tillbook.operators.sales import hourly, repeat, scorecard
from tillbook.operators.sales.cleaning import (
    clean_lines,
    filter_by_period,
    filter_valid_headers,
)
from tillbook.operators.sales.dumps import RECENCY_ORDER
from tillbook.operators.sales.months import explode_month_masks
from tillbook.periods import Period, history_months, report_month
from tillbook.plans.inputs import RUN_DATE, Tables
from tillbook.plans.intake.landed import restore_landing
from tillbook.plans.intake.site_months import SiteMonthTable
from tillbook.rules import RepeatRules, ScorecardRules
from tillbook.schemas import (
    DETAIL_COLUMNS,
    DUMP_COLUMNS,
    LONG,
    MONEY,
    POLICY_COLUMNS,
    TEXT,
    make_schema,
)
from tillbook.sinks.reports import publish_month, quarantine
from tillbook.sources import landing
from tillbook.sources.archives import unzip
from tillbook.sources.csv_lines import parse_with_header
from tillbook.sources.files import scan_text
from tillbook.sources.listing import list_files
from tillbook.sources.records import TextLines
from tillbook.workspace import materialize, resolve_output_root, run_concurrently

log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = make_schema(report=TEXT, n_rows=LONG, amount=MONEY, error=TEXT)
# Sales line columns required by the repeat-customer reports.
_VISIT_COLUMNS = [
    *repeat.STORE_CUSTOMER_KEY,
    "month",
    "billdate",
    "billseries",
    "salesmanname",
    "productcode",
]


class ReportsFailedError(RuntimeError):
    """Raised when some reports in a daily run fail, after all the others have been published."""


def _memoize(make: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """Memoize ``make`` with a lock so that concurrent reports compute it only once."""
    lock, cache = threading.Lock(), []

    def get_or_compute() -> DataFrame:
        with lock:
            if not cache:
                cache.append(make())
        return cache[0]

    return get_or_compute


def _union_visits_and_masks(lines: DataFrame) -> DataFrame:
    visits = repeat.filter_visit_lines(lines).select(
        "source_file", *_VISIT_COLUMNS, "amount"
    )
    return visits.unionByName(repeat.visit_masks(lines), allowMissingColumns=True)


@dataclass
class DailyRunContext:
    """Inputs for one run, loaded lazily so a bad input fails only the reports that depend on it.

    ``listing`` lists the dumps and history files in ``input_dir``. If omitted, the directory is
    listed and modification times are used as arrival times, which is unreliable for copied files.
    """

    run_date: date
    input_dir: str
    output_dir: str
    products: Tables
    listing: DataFrame | None = None
    rules: ScorecardRules = scorecard.RULES
    repeat_rules: RepeatRules = repeat.DEFAULT_RULES

    def __post_init__(self) -> None:
        self.spark = self.products.spark
        self.month = report_month(self.run_date)
        self.period = Period.months_until(self.month)
        self.closed_months = history_months(
            self.run_date, self.repeat_rules.lookback_months
        )
        self.files = _memoize(self._list_files)
        self.dump_rows = _memoize(self._read_dumps)
        self.lines = _memoize(self._clean_lines)
        self.month_lines = _memoize(lambda: filter_by_period(self.lines(), self.period))
        self.history = _memoize(self._update_history)
        self.user_sales = _memoize(self._user_sales)

    def masks(self) -> DataFrame:
        """Return bitmasks of visit months per store and customer from the history files."""
        return self.history().dropna(subset="mask")

    def lines_with_history(self) -> DataFrame:
        history_lines = (
            self.history().filter(F.isnull("mask")).select(*_VISIT_COLUMNS, "amount")
        )
        return history_lines.union(self.lines().select(*history_lines.columns))

    def policy(self) -> DataFrame:
        text = scan_text(self.spark, self.input_dir, landing.POLICIES)
        return self._parse(text, POLICY_COLUMNS, 0, "policy_lines")

    def _set_aside(self, rows: DataFrame, name: str) -> None:
        quarantine(rows, self.output_dir, f"{name}/run_date={self.run_date}")

    def _parse(
        self, text: TextLines, columns: StructType, preamble: int, name: str
    ) -> DataFrame:
        parsed = parse_with_header(
            text.records(preamble), columns, preamble, store=True
        )
        self._set_aside(parsed.malformed, name)
        return parsed.rows

    def _list_files(self) -> DataFrame:
        if self.listing is not None:
            return self.listing
        file_sets = landing.get_dump_file_set(
            self.run_date
        ), landing.get_history_file_set(self.closed_months)
        return list_files(self.spark, self.input_dir, *file_sets)

    def _read_dumps(self) -> DataFrame:
        """Read the latest readable dump per site and kind; the others are only validated."""
        daily_dumps = landing.identify_dumps(self.files()).filter(
            F.col("dump_date") == self.run_date
        )
        text, validated = unzip(
            daily_dumps, one_per=["site", "dump_kind"], rank=RECENCY_ORDER
        )
        return run_concurrently(
            self.spark,
            lambda: self._parse(
                text, DUMP_COLUMNS, landing.SALES_PREAMBLE_LINES, "dump_lines"
            ),
            lambda: self._set_aside(
                validated.select("file_path", "defect").dropna(), "dumps"
            ),
        )[0]

    def _clean_lines(self) -> DataFrame:
        rows = self.dump_rows().filter(landing.is_from_dump(landing.DETAIL))
        return clean_lines(rows.select("source_file", "row_pos", *DETAIL_COLUMNS.names))

    def _update_history(self) -> DataFrame:
        """Load history incrementally, parsing a file only when first needed or when it changes."""
        history_table = SiteMonthTable(
            self.spark, f"{self.output_dir}/closed_months", _union_visits_and_masks
        )
        is_needed = landing.get_history_file_set(self.closed_months).may_hold(
            F.col("file_path")
        )
        history_table.take_in(self.files().filter(is_needed))
        return history_table.read(self.closed_months)

    def _user_sales(self) -> DataFrame:
        headers = self.dump_rows().filter(landing.is_from_dump(landing.ABSTRACT))
        sales = scorecard.user_sales(
            self.month_lines(),
            filter_valid_headers(headers, self.period),
            self.products["product_labels"],
            self.products["chronic_products"],
            self.rules,
        )
        return materialize(sales, "user-sales")


def _build_scorecard(day: DailyRunContext) -> DataFrame:
    policy = day.policy()
    multivitamins = day.products["multivitamin_products"]
    mix = scorecard.bill_size_mix(day.month_lines(), policy, multivitamins, day.rules)
    mix = materialize(mix, "size-mix")
    return scorecard.join_sales_and_mix(day.user_sales(), mix)


def _build_extract(day: DailyRunContext) -> DataFrame:
    return scorecard.offer_otc_extract(
        day.month_lines(), day.products["product_labels"], day.rules
    )


def _build_repeat_customers(day: DailyRunContext) -> DataFrame:
    """Build the repeat-customer report. Lookback-only months use bitmasks to skip reading lines."""
    visit_months = explode_month_masks(day.masks(), []).union(
        repeat.filter_visit_lines(day.lines()).select("month")
    )
    eligible_months = repeat.get_months_with_history(
        visit_months, day.repeat_rules.lookback_months
    )
    months = [
        month
        for (month,) in eligible_months.filter(F.year("month") <= MAXYEAR).collect()
    ]
    lines = day.lines_with_history().filter(among("month", months))
    labels = day.products["product_labels"]
    return repeat.repeat_customers(lines, labels, day.repeat_rules, day.masks())


def _build_repeat_acute_chronic(day: DailyRunContext) -> DataFrame:
    chronic = day.products["chronic_products"]
    return repeat.repeat_acute_chronic(
        day.lines_with_history(), chronic, day.repeat_rules
    )


ReportBuilders = Mapping[str, Callable[[DailyRunContext], DataFrame]]

STANDARD_REPORTS: ReportBuilders = {
    "scorecard": _build_scorecard,
    "user_sales": lambda day: day.user_sales(),
    "offer_otc_extract": _build_extract,
    "returns_summary": lambda day: scorecard.returns_summary(day.lines()),
    "hourly_sales": lambda day: hourly.hourly_sales(day.lines()),
    "repeat_customers": _build_repeat_customers,
}
ALL_REPORTS: ReportBuilders = {
    **STANDARD_REPORTS,
    "repeat_acute_chronic": _build_repeat_acute_chronic,
}


def _publish_report(
    day: DailyRunContext, name: str, make: Callable[[DailyRunContext], DataFrame]
) -> tuple:
    try:
        published = publish_month(make(day), day.output_dir, name, day.month)
        return name, *published.agg(F.count("*"), sum_money("amount")).first(), None
    except Exception as error:
        log.exception("report %s failed", name)
        return name, None, None, f"{type(error).__name__}: {error}"


def publish_daily_reports(
    day: DailyRunContext, reports: ReportBuilders = STANDARD_REPORTS
) -> DataFrame:
    """Overwrite each report's partition for the report month, then record and return the outcomes.

    Reports run concurrently. If any fail, the rest are still published and the outcomes recorded
    before :class:`ReportsFailedError` is raised. Rerunning is always safe.
    """
    jobs = (
        partial(_publish_report, day, name, builder)
        for name, builder in reports.items()
    )
    outcomes = run_concurrently(day.spark, *jobs)
    outcomes_df = day.spark.createDataFrame(outcomes, _OUTCOME_SCHEMA).repartition(1)
    outcomes_df = publish_month(outcomes_df, day.output_dir, "outcomes", day.month)
    if failures := [f"{name} ({error})" for name, _, _, error in outcomes if error]:
        raise ReportsFailedError("; ".join(failures))
    return outcomes_df.select(
        "report",
        F.lit(day.month.year).alias("report_year"),
        F.lit(day.month.month).alias("report_month"),
        "n_rows",
        "amount",
    )


def daily_report_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    reports: ReportBuilders = STANDARD_REPORTS,
) -> DataFrame:
    """Publish all sales reports from the day's dumps; return each report's row count and amount.

    ``data_dir`` contains the product tables. If ``landing_dir`` is omitted, site files are restored
    from the ``landing_files`` table in ``data_dir``. To use custom rules, pass your own
    :class:`DailyRunContext` to :func:`publish_daily_reports`.
    """
    tables, listing = Tables(spark, data_dir), None
    if landing_dir is None:
        history = landing.get_history_file_set(
            history_months(run_date, repeat.DEFAULT_RULES.lookback_months)
        )
        file_sets = landing.get_dump_file_set(run_date), history, landing.POLICIES
        landing_dir, listing = restore_landing(tables, *file_sets)
    day = DailyRunContext(
        run_date, landing_dir, resolve_output_root(spark, output_dir), tables, listing
    )
    return publish_daily_reports(day, reports)
