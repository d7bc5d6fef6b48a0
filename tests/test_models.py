"""Test that models beat simple baselines on a holdout year without data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, isnotnull

from starmart.models.categories import product_category_imputation
from starmart.models.customers import churn_scores, customer_segments
from starmart.models.demand import category_demand_forecast
from starmart.models.late_payment import late_payment_risk
from starmart.models.recommendations import (
    PRIOR_PURCHASES,
    RECENT_BUYER_WEIGHT,
    product_recommendations,
)
from starmart.rules import get_latest_headers
from starmart.schemas import SOURCE_TABLES
from starmart.sources.extracts import extract_table
from tests.compare import query_rows
from tests.tables import sample_extracts, collect_sorted_rows, write_extracts

MODELS = [
    customer_segments,
    churn_scores,
    late_payment_risk,
    product_recommendations,
    category_demand_forecast,
    product_category_imputation,
]
PURCHASES = """SELECT customer_id, s.product_id, p.category_id, max(year(order_date))
               FROM sales s JOIN products p USING (product_sk)
               WHERE customer_sk IS NOT NULL AND year(order_date) {} GROUP BY ALL"""


def roc_auc(labels, scores):
    labels = np.asarray(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    n_pos = labels.sum()
    return (ranks[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def source_before_date(spark, folder, cutoff):
    """Return the source tables, keeping only orders and payments dated before ``cutoff``."""
    tables = {name: extract_table(spark, folder, name) for name in SOURCE_TABLES}
    tables["order_header"] = get_latest_headers(tables["order_header"]).where(
        f"order_date < '{cutoff}'"
    )
    tables["payment"] = tables["payment"].where(f"payment_date < '{cutoff}'")
    return tables


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.__name__)
def test_models_handle_empty_and_edge_case_inputs(spark, empty, odd, model):
    empty_result = model(spark, empty)
    result = model(spark, odd)
    assert empty_result.collect() == [] and empty_result.dtypes == result.dtypes
    outputs = [row[-1] for row in result.collect()]
    assert outputs and all(isinstance(v, str) or math.isfinite(v) for v in outputs)


def test_segments_form_compact_clusters(spark, medium):
    result = customer_segments(spark, medium).toPandas()
    features = np.log1p(
        result[["recency_days", "order_count", "revenue"]].to_numpy(float)
    )
    features = (features - features.mean(0)) / features.std(0)
    assert set(result.segment) == set(range(5))
    centroids = np.array(
        [features[result.segment == segment].mean(0) for segment in range(5)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (sq_distances.argmin(1) == result.segment).mean() > 0.97
    assert (
        sq_distances[range(len(features)), result.segment].sum()
        < 0.35 * (features**2).sum()
    )


def test_churn_beats_recency_baseline_and_is_calibrated(spark, medium):
    ground_truth = query_rows(
        """SELECT customer_id, NOT bool_or(year(order_date) = 2025),
                  DATE '2025-01-01' - max(order_date) FILTER (year(order_date) = 2024) AS recency
           FROM sales WHERE customer_sk IS NOT NULL
           GROUP BY customer_id HAVING recency IS NOT NULL""",
        medium,
    )
    ids, churned, recency = zip(*sorted(ground_truth))
    actual_ids, actual_churned, probabilities = zip(
        *collect_sorted_rows(churn_scores(spark, medium))
    )
    assert (actual_ids, actual_churned) == (ids, churned)
    assert roc_auc(churned, probabilities) > roc_auc(churned, recency)
    assert np.mean(probabilities) == pytest.approx(np.mean(churned), abs=0.07)

    without_holdout = collect_sorted_rows(
        churn_scores(spark, source_before_date(spark, medium, "2025-01-01"))
    )
    assert [row[2] for row in without_holdout] == pytest.approx(probabilities, abs=1e-6)


def test_churn_stays_calibrated_with_single_day_order_spike(spark, medium):
    tables = {name: extract_table(spark, medium, name) for name in SOURCE_TABLES}
    spike = {"customer_id": "1", "order_date": "DATE '2024-06-03'"}
    overrides = {
        name: expr(f"IF(order_id % 3 = 0, {spike[name]}, {name})") for name in spike
    }
    tables["order_header"] = tables["order_header"].withColumns(overrides)
    _, churned, probabilities = zip(*churn_scores(spark, tables).collect())
    assert np.mean(probabilities) == pytest.approx(np.mean(churned), abs=0.07)


@pytest.mark.parametrize("data", ["medium", "odd"])
def test_order_is_late_if_not_fully_paid_within_terms(request, spark, data):
    folder = request.getfixturevalue(data)
    expected = query_rows(
        """SELECT order_id, owed > (
               SELECT coalesce(sum(amount), 0) FROM payments p
               WHERE p.customer_id = o.customer_id AND amount > 0
                 AND payment_date <= order_date + 60)
           FROM (SELECT customer_id, order_id, order_date, sum(line_total) AS value,
                        sum(value) OVER (PARTITION BY customer_id ORDER BY order_date, order_id)
                            AS owed
                 FROM sales WHERE customer_sk IS NOT NULL GROUP BY 1, 2, 3) o
           WHERE value > 0 AND order_date BETWEEN '2025-01-01' AND '2025-10-31'""",
        folder,
    )
    assert collect_sorted_rows(
        late_payment_risk(spark, folder), "order_id", "late"
    ) == sorted(expected)


def test_late_payment_risk_has_high_auc_without_leakage(spark, medium):
    ids, late, probabilities = zip(
        *collect_sorted_rows(late_payment_risk(spark, medium))
    )
    assert roc_auc(late, probabilities) > 0.8
    assert np.mean(probabilities) == pytest.approx(np.mean(late), abs=0.07)

    scores = dict(zip(ids, probabilities))
    cutoff_result = collect_sorted_rows(
        late_payment_risk(spark, source_before_date(spark, medium, "2025-01-20"))
    )
    assert cutoff_result and all(
        p == pytest.approx(scores[order], abs=1e-6) for order, _, p in cutoff_result
    )


@pytest.mark.parametrize("data", ["small", "odd"])
def test_recommendations_match_brute_force_scoring(request, spark, data):
    folder = request.getfixturevalue(data)
    purchases = query_rows(PURCHASES.format("< 2025"), folder)
    purchased = defaultdict(set)
    popularity = Counter()
    category_by_product = {}
    for customer, product, category, year in purchases:
        purchased[customer].add(product)
        popularity[product] += RECENT_BUYER_WEIGHT if year == 2024 else 1
        category_by_product[product] = category
    category_counts = Counter(category for _, _, category, _ in purchases)
    prior = {
        category: PRIOR_PURCHASES * n / len(purchases)
        for category, n in category_counts.items()
    }

    expected = []
    for customer, products in sorted(purchased.items()):
        affinity = Counter(
            category_by_product[p] for p in products if category_by_product[p]
        )
        boost = {p: 1 + affinity[c] / prior[c] for p, c in category_by_product.items()}
        scored = [
            (-popularity[p] * boost[p], p)
            for p in category_by_product
            if p not in products
        ]
        expected += [
            (customer, n, p) for n, (_, p) in enumerate(sorted(scored)[:10], start=1)
        ]
    assert (
        collect_sorted_rows(product_recommendations(spark, folder).drop("score"))
        == expected
    )


def test_recommendations_beat_popularity_baseline(spark, medium):
    purchased = {(c, p) for c, p, *_ in query_rows(PURCHASES.format("< 2025"), medium)}
    holdout = {(c, p) for c, p, *_ in query_rows(PURCHASES.format("= 2025"), medium)}
    buyer_counts = Counter(product for _, product in purchased)
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (customer, product)
        for customer in {customer for customer, _ in purchased}
        for product in [p for p in ranked_products if (customer, p) not in purchased][
            :10
        ]
    }
    recommended = set(
        collect_sorted_rows(
            product_recommendations(spark, medium), "customer_id", "product_id"
        )
    )
    assert len(recommended & holdout) > 1.2 * len(baseline & holdout)


def test_forecast_beats_seasonal_naive_baseline(spark, medium):
    monthly_sales = query_rows(
        """SELECT category_id, strftime(order_date, '%Y-%m-01'), sum(quantity)
           FROM sales GROUP BY ALL""",
        medium,
    )
    units_sold = Counter(
        {(category, month): units for category, month, units in monthly_sales}
    )
    result = collect_sorted_rows(category_demand_forecast(spark, medium))
    assert set(Counter(row[0] for row in result).values()) == {12}
    assert all(
        actual == units_sold[category, month] for category, month, actual, _ in result
    )
    baseline_error = sum(
        abs(a - units_sold[c, month.replace("2025", "2024")])
        for c, month, a, _ in result
    )
    assert (
        sum(abs(actual - forecast) for *_, actual, forecast in result)
        < 0.9 * baseline_error
    )

    without_holdout = collect_sorted_rows(
        category_demand_forecast(spark, source_before_date(spark, medium, "2025-01-01"))
    )
    assert [row[3] for row in without_holdout] == pytest.approx(
        [row[3] for row in result]
    )


def test_forecast_is_robust_to_outlier_order(spark, tmp_path):
    received_at = "2025-01-01 00:00:00"
    months = [date(2021 + n // 12, 1 + n % 12, 1) for n in range(48)]
    tables = sample_extracts() | {
        "order_header": [
            (n, 1, month, n, received_at) for n, month in enumerate(months)
        ],
        "order_line": [
            (n, 1, 10, 10**6 if n == 40 else 5, "1.00", received_at) for n in range(48)
        ],
    }
    result = category_demand_forecast(spark, write_extracts(tmp_path, **tables))
    assert [row[3] for row in collect_sorted_rows(result)] == pytest.approx([5] * 12)


def test_category_imputation_beats_majority_class_baseline(spark, medium):
    result = product_category_imputation(spark, medium).where(
        isnotnull("known_category")
    )
    labels, predictions = zip(*collect_sorted_rows(result.drop("product_id")))
    baseline_errors = len(labels) - max(Counter(labels).values())
    assert sum(a != b for a, b in zip(labels, predictions)) < 0.4 * baseline_errors


def test_category_imputation_has_no_label_leakage(spark, tmp_path):
    tables = sample_extracts()
    unlabelled = (13, "Pala", None, None, None, 9)
    for count, expected in ((1, [None, "TOOLS"]), (2, ["TREES", "TOOLS", "TOOLS"])):
        products = [*tables["src_product"][:count], unlabelled]
        source = write_extracts(
            tmp_path / str(count), **tables | {"src_product": products}
        )
        assert [
            row[2]
            for row in collect_sorted_rows(product_category_imputation(spark, source))
        ] == expected
