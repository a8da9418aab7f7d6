"""Test approximate aggregates against exact results, and models on holdout data and baselines."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.helpers import (
    assert_same_rows,
    make_bill_line,
    parametrize_jobs,
    run_reference_sql,
    values,
    write_tables,
)
from tests.odd_tables import generate_edge_case_tables
from tillbook.plans.insights import dashboards, models

MODELS = [
    models.repeat_propensity,
    models.demand_forecast,
    models.product_label_prediction,
    models.customer_segments,
    models.product_recommendations,
]
ROBUSTNESS_DATASETS = ("large_data", "odd_data", "no_data")
TRAINABLE_DATASETS = ("sample_data", "large_data")


@parametrize_jobs(dashboards.approx_distinct_customers, on=ROBUSTNESS_DATASETS)
def test_customer_estimates_are_within_five_percent(result, data):
    counts_query = """
        SELECT (alternatestorecode, month), count(DISTINCT customercode)
        FROM result WHERE customercode <> 1 GROUP BY CUBE (alternatestorecode, month)
    """
    exact_counts = dict(run_reference_sql(data, "sale_lines", counts_query))
    assert len(result.rows) == len(exact_counts)
    for scope, store, month, estimate in result.rows:
        assert estimate == pytest.approx(exact_counts[store, month], rel=0.05, abs=3)
        assert ("store" in scope, "month" in scope) == (
            store is not None,
            month is not None,
        )


@parametrize_jobs(dashboards.approx_bill_quantiles, on=ROBUSTNESS_DATASETS)
def test_bill_quantile_rank_error_is_within_one_percent(result, data):
    totals_query = """
        SELECT alternatestorecode, month, sum(amount) FROM result WHERE billnumber IS NOT NULL
        GROUP BY alternatestorecode, month, storecode, billdate, billnumber
    """
    totals = defaultdict(list)
    for store, month, total in run_reference_sql(data, "sale_lines", totals_query):
        totals[store, month].append(total)
    assert len(result.rows) == 5 * len(totals)
    for store, month, percentile, count, estimate in result.rows:
        group_totals = totals[store, month]
        assert count == len(group_totals) and estimate in group_totals
        assert (
            100 * sum(total <= estimate for total in group_totals)
            >= (percentile - 1) * count
        )
        assert (
            100 * sum(total < estimate for total in group_totals)
            <= (percentile + 1) * count
        )


@parametrize_jobs(dashboards.approx_top_products, on=ROBUSTNESS_DATASETS)
def test_top_products_include_frequent_and_exclude_rare_products(result, data):
    counts_query = """
        SELECT month, productcode, count(*), sum(count(*)) OVER (PARTITION BY month)
        FROM result WHERE productcode IS NOT NULL GROUP BY month, productcode
    """
    reported = {row[:2]: row for row in result.rows}
    for month, product, count, month_lines in run_reference_sql(
        data, "sale_lines", counts_query
    ):
        if row := reported.pop((month, product), None):
            assert row.month_lines == month_lines and count >= 0.004 * month_lines
            assert abs(row.n_lines - count) <= 0.001 * month_lines
        else:
            assert count < 0.005 * month_lines
    assert not reported


def area_under_curve(scores, labels) -> float:
    n_positive = labels.sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(scores) - n_positive)
    )


@parametrize_jobs(models.repeat_propensity, on=TRAINABLE_DATASETS)
def test_propensity_beats_recency_baseline_and_is_calibrated(result, data):
    customers_query = """
        SELECT alternatestorecode, customercode,
            max(billdate) FILTER (month BETWEEN '2023-02-01' AND '2023-04-01') AS last_date,
            bool_or(month = '2023-05-01')
        FROM result WHERE customercode <> 1 GROUP BY ALL HAVING last_date IS NOT NULL
    """
    assert_same_rows(
        [row[:-1] for row in result.rows],
        run_reference_sql(data, "sale_lines", customers_query),
    )
    pdf = result.to_pandas()
    recency_auc = area_under_curve(pdf.last_date, pdf.came_back)
    assert area_under_curve(pdf.score, pdf.came_back) > recency_auc
    assert pdf.score.mean() == pytest.approx(pdf.came_back.mean(), abs=0.1)


@parametrize_jobs(models.demand_forecast, on=TRAINABLE_DATASETS)
def test_forecast_beats_previous_month_baseline(result, data):
    demand_query = """
        SELECT alternatestorecode, productcode,
            sum(if(month = '2023-04-01', quantity, 0)), sum(if(month = '2023-05-01', quantity, 0))
        FROM result WHERE billseries = 'SC' AND productcode IS NOT NULL AND quantity > 0
        GROUP BY ALL HAVING bool_or(month BETWEEN '2023-02-01' AND '2023-04-01')
    """
    assert_same_rows(
        [row[:-1] for row in result.rows],
        run_reference_sql(data, "clean_lines", demand_query),
    )
    pdf = result.to_pandas()
    assert pdf.forecast_qty.between(0, np.inf, inclusive="left").all()
    mse = [
        ((predicted - pdf.may_qty) ** 2).mean()
        for predicted in (pdf.forecast_qty, pdf.april_qty)
    ]
    assert mse[0] < 0.8 * mse[1]


@parametrize_jobs(models.product_label_prediction, on=TRAINABLE_DATASETS)
def test_holdout_label_accuracy_beats_majority_class_baseline(result):
    pdf = result.to_pandas()
    train, test = (pdf[pdf.data_split == split] for split in ("train", "test"))
    assert (test.productcode % 5 == 0).all() and (train.productcode % 5 != 0).all()
    assert pdf.predicted_label.isin(train.mislabel).all()
    baseline_accuracy = (test.mislabel == train.mislabel.mode()[0]).mean()
    assert (test.mislabel == test.predicted_label).mean() > baseline_accuracy + 0.3


@parametrize_jobs(models.customer_segments, on=TRAINABLE_DATASETS)
def test_segments_are_compact_and_ordered_by_spend(result, data):
    rfm_query = """
        SELECT customercode, max(max(billdate)) OVER () - max(billdate),
            count(DISTINCT billdate), sum(amount)
        FROM result WHERE customercode <> 1 GROUP BY customercode
    """
    assert_same_rows(
        [row[:-1] for row in result.rows],
        run_reference_sql(data, "sale_lines", rfm_query),
    )
    pdf = result.to_pandas()
    features = np.log1p(pdf[["recency_days", "visit_days", "amount"]].to_numpy(float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == pdf.segment).mean() >= 0.95
    assert ((features - centroids[pdf.segment]) ** 2).sum() <= 0.4 * (features**2).sum()
    assert (np.diff(centroids[:, 2]) > 0).all()


def get_products_by_customer(
    data_dir: str, month_predicate: str
) -> dict[int, set[int]]:
    products_query = f"""
        SELECT customercode, list(productcode) FROM result
        WHERE customercode <> 1 AND productcode IS NOT NULL AND month {month_predicate} GROUP BY ALL
    """
    return {
        customer: set(codes)
        for customer, codes in run_reference_sql(data_dir, "sale_lines", products_query)
    }


@parametrize_jobs(models.product_recommendations, on=ROBUSTNESS_DATASETS)
def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    result, data
):
    history = get_products_by_customer(data, "< '2023-05-01'")
    holdout = get_products_by_customer(data, ">= '2023-05-01'")
    buyer_counts = Counter(code for codes in history.values() for code in codes)
    recommendations = defaultdict(list)
    for customer, rank, product in sorted(result.rows):
        recommendations[customer].append(product)
        assert rank == len(set(recommendations[customer]))
        assert product in buyer_counts and product not in history[customer]
    assert all(
        len(recommendations[c]) == min(5, len(buyer_counts) - len(purchased))
        for c, purchased in history.items()
    )

    def count_hits(recommend):
        return sum(
            len(holdout.get(customer, set()) & set(recommend(customer)))
            for customer in history
        )

    popular = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))
    if len(history) >= 5000:
        assert count_hits(recommendations.get) > count_hits(
            lambda c: [p for p in popular if p not in history[c]][:5]
        )


@pytest.mark.parametrize(
    "job, outcome",
    [
        (models.repeat_propensity, "came_back"),
        (models.demand_forecast, "may_qty"),
        (models.product_recommendations, ""),
    ],
)
def test_target_month_does_not_leak_into_predictions(
    spark, odd_data, tmp_path, job, outcome
):
    history_rows = [
        row
        for row in generate_edge_case_tables(seed=1)["sales_detail"]
        if not (row["billdate"] or "").endswith(("5/2023", "6/2023"))
    ]
    history_only_df = job(spark, write_tables(tmp_path, sales_detail=history_rows))
    assert_same_rows(
        job(spark, odd_data).drop(outcome), values(history_only_df.drop(outcome))
    )


@pytest.mark.parametrize("job", MODELS)
def test_models_handle_insufficient_training_data(spark, no_data, tmp_path, job):
    minimal_data_dir = write_tables(
        tmp_path,
        sales_detail=[
            make_bill_line(billdate="1/4/2023", customercode=n, productcode=n)
            for n in (2, 3)
        ],
        product_labels=[{"productcode": 2, "mislabel": "Generic OTC"}],
    )
    assert (
        job(spark, minimal_data_dir)
        .dropna(subset=job(spark, no_data).columns[-1])
        .count()
        == 2
    )
