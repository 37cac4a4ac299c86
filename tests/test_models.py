"""Models outperform simple baselines on holdout data, do not leak data past the cutoff, and handle edge cases."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from ordermill.analyses.plain_sql import ORDER_PURCHASES, ORDER_VALUES, RFM_BASE
from ordermill.functions.plain_sql import rounded
from ordermill.jobs import get_package_jobs
from ordermill.models import queries, recommendations
from tests.awkward import generate_edge_case_shop
from tests.support import (
    assert_same_rows,
    rows_of,
    run_sql,
    sample_folder,
    stages_run,
    write_shop,
)

CUTOFF = datetime(2026, 2, 10)
FORECAST_START = datetime(2026, 7, 12)
TRAIN_FILTER = f"order_date < '{CUTOFF}'"
HOLDOUT_FILTER = (
    f"order_date >= '{CUTOFF}' AND order_date < '{CUTOFF + timedelta(days=180)}'"
)

OUTCOMES = f"""
    SELECT customer_id, DATE '{CUTOFF.date()}' - (max(order_date) FILTER ({TRAIN_FILTER}))::DATE AS days_since_order,
           count(*) FILTER ({HOLDOUT_FILTER}) = 0 AS churned,
           {rounded(f"coalesce(sum(amount) FILTER ({HOLDOUT_FILTER}), 0)")} AS actual_spend
    FROM dw_orders LEFT JOIN (SELECT order_id, amount FROM ({ORDER_VALUES})) USING (order_id)
    WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING days_since_order IS NOT NULL"""

DAILY_REGION_REVENUE = f"""
    SELECT region_code, calendar_day, {rounded("coalesce(sum(amount), 0)")} AS actual_revenue
    FROM (SELECT DISTINCT region_code, DATE '{FORECAST_START.date()}' + unnest(range(-7, 28))::INT AS calendar_day
          FROM dw_orders WHERE region_code IS NOT NULL AND order_date < '{FORECAST_START}')
    LEFT JOIN (SELECT *, order_date::DATE AS calendar_day FROM ({ORDER_VALUES})) USING (region_code, calendar_day)
    GROUP BY ALL"""


@pytest.fixture(scope="module")
def young_shop(tmp_path_factory) -> str:
    """Write a dataset with per-customer order rates and every first order in the 170 days before the cutoff."""
    rng, orders = np.random.default_rng(0), []
    for customer_id in range(3000):
        day_offset = -rng.uniform(1, 170)
        order_rate = rng.gamma(0.6, 1 / 50)
        while day_offset < 180:
            orders.append(
                (
                    len(orders),
                    customer_id,
                    CUTOFF + timedelta(days=day_offset),
                    None,
                    None,
                )
            )
            day_offset += rng.exponential(1 / order_rate)
    order_items = [
        (n, n, 1, 1.0, round(rng.lognormal(4, 0.7), 2), 0.0) for n in range(len(orders))
    ]
    return write_shop(
        tmp_path_factory.mktemp("young"), dw_orders=orders, dw_order_items=order_items
    )


@pytest.fixture(params=["medium_shop", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def products_by_customer(folder: str, date_filter: str) -> dict[int, set[int]]:
    query = f"""SELECT customer_id, list(product_id) FROM ({ORDER_PURCHASES}) JOIN dw_products USING (product_id)
                 WHERE customer_id IS NOT NULL AND {date_filter} GROUP BY ALL"""
    return {
        customer: set(products)
        for customer, products in rows_of(run_sql(folder, query))
    }


def get_recommendations(spark, folder: str) -> dict[int, list[int]]:
    recommended = defaultdict(list)
    for customer, rank_no, product in rows_of(
        queries.product_recommendations(spark, folder)
    ):
        recommended[customer].append(product)
        assert rank_no == len(recommended[customer])
    return recommended


@pytest.mark.parametrize("job", get_package_jobs("models"))
def test_empty_input_returns_no_rows(spark, empty_shop, job):
    assert rows_of(get_package_jobs("models")[job](spark, empty_shop)) == []


def test_clusters_are_compact_and_numbered_by_spend(spark, folder):
    result = queries.customer_clusters(spark, folder)
    assert_same_rows(
        result.drop("cluster_no"),
        run_sql(folder, f"FROM ({RFM_BASE}) WHERE COLUMNS(*) IS NOT NULL"),
    )

    buyers = result.toPandas()
    log_features = np.log1p(
        buyers[["recency_days", "frequency", "monetary"]].clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(buyers.cluster_no).mean().to_numpy()
    nearest_cluster = 1 + ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    ).argmin(axis=1)

    def inertia(labels) -> float:
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert list(
        buyers.groupby("cluster_no").monetary.mean().sort_values(ascending=False).index
    ) == [1, 2, 3, 4, 5]
    assert (nearest_cluster == buyers.cluster_no).mean() >= 0.97
    assert inertia(buyers.cluster_no) <= 0.8 * inertia(
        pd.qcut(buyers.monetary.rank(method="first"), 5, labels=False)
    )


def test_clusters_do_not_depend_on_partitioning(spark, spark_at_scale, medium_shop):
    assert_same_rows(
        *(
            queries.customer_clusters(session, medium_shop)
            for session in (spark, spark_at_scale)
        )
    )


@pytest.mark.parametrize(
    ("spends", "expected"),
    [
        ([5, 5], [1, 1]),
        ([5, 900, 5, 900.01], [3, 2, 3, 1]),
        ([1, 2, 3, 4, 5], [5, 4, 3, 2, 1]),
    ],
)
def test_small_input_gets_one_cluster_per_distinct_point(spark, shop, spends, expected):
    folder = shop(
        dw_orders=[(n, n, CUTOFF, None, None) for n in range(len(spends))],
        dw_order_items=[(n, n, 1, 1.0, spend, 0.0) for n, spend in enumerate(spends)],
    )
    assert [
        row[-1] for row in rows_of(queries.customer_clusters(spark, folder))
    ] == expected


@pytest.mark.parametrize(
    "folder", ["medium_shop", "awkward", "young_shop"], indirect=True
)
def test_churn_prediction(spark, folder):
    result = queries.churn_prediction(spark, folder)
    assert_same_rows(
        result.drop("churn_probability"),
        run_sql(folder, OUTCOMES).drop_columns("actual_spend"),
    )

    customers = result.toPandas()
    probability = customers.churn_probability
    churned = customers.churned
    assert probability.between(0, 1).all()
    if len(customers) >= 1000:
        assert ((probability - churned) ** 2).mean() < churned.var(ddof=0)
        assert area_under_curve(probability, churned) > area_under_curve(
            customers.days_since_order, churned
        )


@pytest.mark.parametrize(
    "folder", ["medium_shop", "awkward", "young_shop"], indirect=True
)
def test_spend_prediction(spark, folder):
    result = queries.future_spend_prediction(spark, folder)
    assert_same_rows(
        result.drop("predicted_spend"),
        run_sql(folder, OUTCOMES).select(["customer_id", "actual_spend"]),
    )

    customers = result.toPandas().sort_values(
        ["predicted_spend", "customer_id"], ascending=[False, True]
    )
    predicted = customers.predicted_spend
    actual = customers.actual_spend
    assert predicted.between(0, math.inf, inclusive="left").all()
    if len(customers) >= 1000:
        assert ((predicted - actual) ** 2).mean() < actual.var(ddof=0)
        assert actual.head(math.ceil(len(actual) / 10)).sum() >= 0.3 * actual.sum()


def test_total_predicted_spend_is_close_to_actual(spark, young_shop):
    for folder in (sample_folder("sf0.1"), young_shop):
        customers = queries.future_spend_prediction(spark, folder).toPandas()
        assert customers.predicted_spend.sum() == pytest.approx(
            customers.actual_spend.sum(), rel=0.1
        )


def test_spend_prediction_is_robust_to_outlier_orders(spark, shop, small_shop):
    tables = {
        name: rows_of(run_sql(small_shop, f"FROM {name}"))
        for name in ("dw_orders", "dw_order_items")
    }
    totals = [
        queries.future_spend_prediction(spark, small_shop)
        .toPandas()
        .predicted_spend.sum()
    ]
    for order_id in (-1, -2):
        tables["dw_orders"].append(
            (order_id, -1, CUTOFF + timedelta(days=3 * order_id), None, None)
        )
        tables["dw_order_items"].append(
            (order_id, order_id, 1, 10_000.0, 10_000.0, 0.0)
        )
        totals.append(
            queries.future_spend_prediction(spark, shop(**tables))
            .toPandas()
            .predicted_spend.sum()
        )
    baseline, with_one_outlier, with_two_outliers = totals
    assert with_one_outlier == pytest.approx(baseline, rel=0.1)
    assert with_two_outliers - baseline < 0.01 * 10_000 * 10_000


def test_homogeneous_customers_get_base_churn_rate(spark, shop):
    first_orders = [(n, n, datetime(2025, 1, 1), None, None) for n in range(100)]
    repeat_orders = [(100 + n, n, datetime(2025, 12, 1), None, None) for n in range(25)]
    churn = queries.churn_prediction(
        spark, shop(dw_orders=first_orders + repeat_orders)
    ).toPandas()
    assert churn.churn_probability.to_numpy() == pytest.approx(0.75, abs=0.01)


def test_forecast_covers_every_region_and_day(spark, folder):
    result = queries.revenue_forecast(spark, folder)
    expected = run_sql(
        folder,
        f"FROM ({DAILY_REGION_REVENUE}) WHERE calendar_day >= '{FORECAST_START}'",
    )
    assert_same_rows(result.drop("forecast_revenue"), expected)
    assert (
        result.toPandas().forecast_revenue.between(0, math.inf, inclusive="left").all()
    )


def test_forecast_beats_seasonal_naive_baseline(spark, medium_shop):
    actual = {
        (region, day): revenue
        for region, day, revenue in rows_of(run_sql(medium_shop, DAILY_REGION_REVENUE))
    }

    def predict_seasonal_naive(region: str, day: date) -> float:
        return actual[
            region, day - timedelta(weeks=(day - FORECAST_START.date()).days // 7 + 1)
        ]

    rows = rows_of(queries.revenue_forecast(spark, medium_shop))
    naive_error = sum(
        abs(revenue - predict_seasonal_naive(region, day))
        for region, day, revenue, _ in rows
    )
    assert (
        sum(abs(revenue - forecast) for _, _, revenue, forecast in rows) < naive_error
    )


def test_recommendations_beat_popularity_baseline(spark, medium_shop):
    train, holdout = (
        products_by_customer(medium_shop, date_filter)
        for date_filter in (TRAIN_FILTER, HOLDOUT_FILTER)
    )
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        customer: [p for p in bestsellers if p not in products][:10]
        for customer, products in train.items()
    }

    def count_hits(recommended: dict[int, list[int]]) -> int:
        return sum(
            not holdout.get(customer, set()).isdisjoint(products)
            for customer, products in recommended.items()
        )

    assert count_hits(get_recommendations(spark, medium_shop)) > count_hits(baseline)


def test_recommendation_candidates_per_task_are_bounded(spark, shop, monkeypatch):
    monkeypatch.setattr(recommendations, "CANDIDATES_PER_TASK", 2000, raising=False)
    folder = shop(
        dw_products=[(n, "Lamp", "Home", f"Shelf {n % 3}", 1.0) for n in range(60)],
        dw_orders=[(n, n, datetime(2025, 1, 1), None, None) for n in range(3000)],
        dw_order_items=[(n, n, n % 60, 1.0, 1.0, 0.0) for n in range(3000)],
    )
    with stages_run(spark) as stages:
        assert len(rows_of(queries.product_recommendations(spark, folder))) == 30_000
    assert (
        max(stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages)
        <= 6000
    )


def test_recommendations_match_brute_force_scoring(spark_at_scale, folder, monkeypatch):
    monkeypatch.setattr(recommendations, "PLACES_PER_RUN", 7)
    purchased = products_by_customer(folder, TRAIN_FILTER)
    group = dict(
        rows_of(
            run_sql(
                folder,
                "SELECT product_id, coalesce(subcategory, category) FROM dw_products",
            )
        )
    )
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    group_totals = Counter(map(group.get, buyer_counts.elements()))
    total = buyer_counts.total()

    actual = get_recommendations(spark_at_scale, folder)
    assert set(actual) <= set(purchased)
    for customer, products in purchased.items():
        affinity = Counter(map(group.get, products))
        scored = [
            (-affinity[group[p]] * (n / group_totals[group[p]]) - n / total, p)
            for p, n in buyer_counts.items()
        ]
        assert (
            actual[customer]
            == [product for _, product in sorted(scored) if product not in products][
                :10
            ]
        )


@pytest.mark.parametrize(
    ("job", "cutoff", "outcome"),
    [
        (queries.churn_prediction, CUTOFF, "churned"),
        (queries.future_spend_prediction, CUTOFF, "actual_spend"),
        (queries.product_recommendations, CUTOFF, "nothing"),
        (queries.revenue_forecast, FORECAST_START, "actual_revenue"),
    ],
)
def test_holdout_orders_do_not_leak_into_predictions(
    spark, shop, small_shop, job, cutoff, outcome
):
    tables = {
        name: rows_of(run_sql(small_shop, f"FROM {name}"))
        for name in ("dw_products", "dw_order_items")
    }
    train_orders = rows_of(
        run_sql(small_shop, f"FROM dw_orders WHERE order_date < '{cutoff}'")
    )
    holdout_ids = rows_of(
        run_sql(
            small_shop, f"SELECT order_id FROM dw_orders WHERE order_date >= '{cutoff}'"
        )
    )
    modified = shop(
        **tables,
        dw_orders=[
            *train_orders,
            *((key, key % 7, cutoff, None, "NEW") for (key,) in holdout_ids),
        ],
    )
    assert_same_rows(
        job(spark, modified).drop(outcome), job(spark, small_shop).drop(outcome)
    )


def test_category_imputation_accuracy_on_holdout(spark, medium_shop):
    holdout = (
        queries.fill_missing_category(spark, medium_shop)
        .dropna(subset="category")
        .toPandas()
    )
    assert len(holdout) >= 100
    assert (holdout.category == holdout.predicted_category).mean() >= 0.75


def test_edge_case_products_get_category_from_training_set(spark, awkward):
    categories = {row[0]: row[2] for row in generate_edge_case_shop()["dw_products"]}
    train_labels = {
        key: category
        for key, category in categories.items()
        if category is not None and key % 5
    }
    rows = rows_of(queries.fill_missing_category(spark, awkward))
    assert {row[:2] for row in rows} == categories.items() - train_labels.items()
    assert {row[2] for row in rows} <= set(train_labels.values())


def test_category_imputation_ignores_case_whitespace_and_holdout_labels(spark, shop):
    products = [
        (1, "Desk Lamp", "Home"),
        (2, "Steel Rake", "Garden"),
        (3, " RAKE\u00a0", None),
        (5, "lamp", "Toys"),
    ]
    rows = [(*product, None, None) for product in products]
    assert rows_of(queries.fill_missing_category(spark, shop(dw_products=rows))) == [
        (3, None, "Garden"),
        (5, "Toys", "Home"),
    ]
    untrained = queries.fill_missing_category(spark, shop(dw_products=rows[2:]))
    assert rows_of(untrained) == [(3, None, None), (5, "Toys", None)]
