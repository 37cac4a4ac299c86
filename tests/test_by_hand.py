"""Check analyses and insights against hand-computed results on tiny datasets, independently of the reference SQL."""

from datetime import date, datetime, timedelta
from itertools import product

import pytest

from ordermill.analyses import queries as analyses
from ordermill.analyses.segmentation import rfm_segment
from ordermill.insights import queries as insights
from ordermill.quality.queries import export_drift
from ordermill.sources.tables import create_small_dataframe
from tests.support import rows_of


def make_sale(
    customer=1,
    day="2024-01-15",
    price=1.0,
    *,
    units=1.0,
    discount=0.0,
    item=1,
    status=None,
    region=None,
):
    """Return the order fields and line fields for a single-line order."""
    return (customer, day and datetime.fromisoformat(day), status, region), (
        item,
        units,
        price,
        discount,
    )


@pytest.fixture
def shop_with(shop):
    def write_dataset(sales, **tables):
        products = [
            (1, "Lamp", "Home", "Light", 4.0),
            (2, "Pen", "Office", "Desk", None),
        ]
        orders = [(n, *order) for n, (order, _) in enumerate(sales)]
        lines = [(n, n, *line) for n, (_, line) in enumerate(sales)] + tables.pop(
            "more_lines", []
        )
        return shop(
            **{
                "dw_orders": orders,
                "dw_order_items": lines,
                "dw_products": products,
                **tables,
            }
        )

    return write_dataset


def test_revenue_by_order_category_and_customer(spark, shop_with):
    sales = [
        make_sale(1, price=999.99, units=2, discount=10),
        make_sale(1, price=5, item=2, units=3),
        make_sale(2, units=-1),
    ]
    data_dir = shop_with(
        [*sales, make_sale(None, price=7)],
        dw_customers=[(n, f"C{n}", None, None, None) for n in (1, 2)],
    )
    assert rows_of(analyses.order_value_summary(spark, data_dir)) == [
        (607.33, 7, 1799.98, 3)
    ]
    assert rows_of(analyses.category_revenue(spark, data_dir)) == [
        ("Home", 1806.98),
        ("Office", 15),
    ]
    assert rows_of(analyses.customer_revenue(spark, data_dir)) == [(1, "C1", 1814.98)]
    assert rows_of(analyses.customer_stats(spark, data_dir)) == [
        (1, "C1", 2, 1814.98, 907.49),
        (2, "C2", 1, None, None),
    ]


def test_top_n_applies_limit_and_breaks_ties_by_lowest_id(spark, shop_with):
    data_dir = shop_with(
        [make_sale(n, item=n, units=2 if n == 19 else 1) for n in range(20)],
        dw_customers=[(n, "C", None, None, None) for n in range(20)],
        dw_products=[(n, "P", None, None, None) for n in range(20)],
    )
    limits = {
        analyses.top_customers: 10,
        analyses.top_products_by_units: 15,
        analyses.top_products_by_revenue: 15,
    }
    for job, limit in limits.items():
        assert [row[0] for row in rows_of(job(spark, data_dir))] == [
            *range(limit - 1),
            19,
        ]


def test_spend_tiers_use_unrounded_totals(spark, shop_with):
    sales = [
        make_sale(n, price=price)
        for n, price in enumerate([39_999.99, 40_000, 100_000, 100_000, None])
    ]
    data_dir = shop_with(
        [
            *sales,
            make_sale(0, price=0.01, discount=10),
            make_sale(3, price=0.01, discount=90),
        ]
    )
    assert rows_of(analyses.spend_tiers(spark, data_dir)) == [
        (0, 40_000, "Low"),
        (1, 40_000, "Medium"),
        (2, 100_000, "Medium"),
        (3, 100_000, "High"),
        (4, None, "Low"),
    ]
    assert rows_of(analyses.spend_tier_summary(spark, data_dir)) == [
        ("High", 1),
        ("Low", 2),
        ("Medium", 2),
    ]


def test_frequency_segment_thresholds_are_two_and_five_orders(spark, shop_with):
    data_dir = shop_with(
        [
            make_sale(order_count)
            for order_count in (1, 2, 4, 5)
            for _ in range(order_count)
        ]
    )
    segments = ["One-Time", "Occasional", "Occasional", "Loyal"]
    assert [
        row[-1] for row in rows_of(analyses.frequency_segments(spark, data_dir))
    ] == segments
    assert rows_of(analyses.frequency_summary(spark, data_dir)) == [
        ("Loyal", 1),
        ("Occasional", 2),
        ("One-Time", 1),
    ]
    assert rows_of(analyses.repeat_customers(spark, data_dir)) == [
        (2, 2),
        (4, 4),
        (5, 5),
    ]


def test_churn_cutoff_is_181_days_before_latest_order(spark, shop_with):
    data_dir = shop_with(
        [
            make_sale(1, "2024-01-01 23:59"),
            make_sale(2, "2024-01-02"),
            make_sale(3, None),
            make_sale(None, "2024-06-30"),
        ]
    )
    assert rows_of(analyses.churned_customers(spark, data_dir)) == [
        (1, date(2024, 1, 1), date(2024, 1, 1), 181)
    ]


def test_cohorts_use_calendar_months(spark, shop_with):
    days = [
        "2024-01-31",
        "2024-02-01",
        "2024-02-02",
        "2024-04-30",
        "2024-05-01",
        "2024-06-30",
        "2024-07-01",
    ]
    data_dir = shop_with(
        [
            *(make_sale(1, day) for day in days),
            make_sale(2),
            make_sale(3),
            make_sale(3, None),
        ]
    )
    assert rows_of(analyses.cohort_assignments(spark, data_dir)) == [
        (n, "2024-01") for n in (1, 2, 3)
    ]
    assert rows_of(analyses.cohort_sizes(spark, data_dir)) == [("2024-01", 3)]
    activity = [row[1:] for row in rows_of(analyses.cohort_activity(spark, data_dir))]
    assert activity == [(0, 3), (1, 1), (3, 1), (4, 1), (5, 1)]
    retention = [row[1:] for row in rows_of(analyses.cohort_retention(spark, data_dir))]
    assert retention == [(0, 3, 3, 100), (1, 1, 3, 33.33), (3, 1, 3, 33.33)]


def test_time_series_sort_null_month_first_and_skip_missing_months(spark, shop_with):
    prices = {None: 10, "2024-01-15": 20, "2024-04-15": 0, "2024-05-15": 50}
    data_dir = shop_with(
        [make_sale(day=day, price=price) for day, price in prices.items()]
    )

    def collect_last_column(job):
        return [row[-1] for row in rows_of(job(spark, data_dir))]

    assert rows_of(analyses.monthly_revenue(spark, data_dir)) == [
        (day and day[:7], p) for day, p in prices.items()
    ]
    assert collect_last_column(analyses.running_revenue) == [10, 30, 30, 80]
    assert collect_last_column(analyses.moving_average) == [10, 15, 10, 23.33]
    assert collect_last_column(analyses.previous_month) == [None, 10, 20, 0]
    assert collect_last_column(analyses.monthly_growth) == [None, 100, -100, None]
    assert collect_last_column(analyses.order_sequence) == [1, 2, 3, 4]


def test_ties_share_a_rank_but_can_span_ntile_buckets(spark, shop_with):
    data_dir = shop_with(
        [
            make_sale(n, price=price, item=n)
            for n, price in enumerate([5, 9, 5, 5, 1, 5])
        ],
        dw_products=[(n, f"P{n}", "Home", None, None) for n in range(6)],
    )
    assert [
        row[-1] for row in rows_of(analyses.lifetime_value_rank(spark, data_dir))
    ] == [2, 1, 2, 2, 6, 2]
    assert [
        row[-1] for row in rows_of(analyses.product_rank_in_category(spark, data_dir))
    ] == [2, 1, 2, 2, 3, 2]
    assert [
        row[-1] for row in rows_of(analyses.lifetime_value_quartile(spark, data_dir))
    ] == [1, 1, 2, 2, 4, 3]
    scores = [row[4:7] for row in rows_of(analyses.rfm_scores(spark, data_dir))]
    assert scores == [(5, 1, 1), (5, 1, 5), (4, 2, 2), (3, 3, 3), (2, 4, 1), (1, 5, 4)]
    summary = [
        ("At Risk", 2, 3),
        ("Loyal Customers", 1, 5),
        ("Potential Loyalists", 3, 6.33),
    ]
    assert rows_of(analyses.rfm_summary(spark, data_dir)) == summary


def test_rfm_segment_maps_every_score_combination(spark):
    names = {
        "L": "Loyal Customers",
        "P": "Potential Loyalists",
        "R": "Regular Customers",
        "A": "At Risk",
        "X": "Lost",
    }
    by_recency_and_frequency = {
        5: "PPLLL",
        4: "PPLLL",
        3: "RRLLL",
        2: "XRRAA",
        1: "XXAAA",
    }
    grid = list(product(range(1, 6), repeat=3))
    scores_df = create_small_dataframe(
        spark, grid, "r_score int, f_score int, m_score int"
    )
    assert rows_of(scores_df.withColumn("segment", rfm_segment())) == [
        (
            r,
            f,
            m,
            (
                "Champions"
                if min(r, f, m) >= 4
                else names[by_recency_and_frequency[r][f - 1]]
            ),
        )
        for r, f, m in grid
    ]


def test_revenue_reconciliation(spark, shop_with):
    data_dir = shop_with(
        [
            make_sale(1, price=1),
            make_sale(None, price=10),
            make_sale(7, price=100, item=99),
        ],
        more_lines=[(9, 99, 1, 1.0, 1000.0, 0.0)],
        dw_customers=[(1, "Ana", None, None, None)],
    )
    assert rows_of(insights.revenue_reconciliation(spark, data_dir)) == [
        ("all_lines", 4, 1111, 0),
        ("by_category", 3, 1011, 100),
        ("by_customer", 1, 1, 1110),
        ("by_month", 3, 111, 1000),
        ("no_customer", 2, 110, 1001),
    ]


def test_future_dated_orders_are_strictly_after_as_of_time(spark, shop_with):
    data_dir = shop_with(
        [
            make_sale(day="2026-08-09"),
            make_sale(day="2026-08-09 00:00:01"),
            make_sale(day="2026-08-11", units=0),
        ]
    )
    assert [
        row[-2:] for row in rows_of(insights.future_dated_orders(spark, data_dir))
    ] == [(0, 1), (2, None)]


def test_revenue_cube_counts_distinct_orders_per_subtotal(spark, shop_with):
    data_dir = shop_with(
        [make_sale(1, region="N"), make_sale(1, price=10, region="S")],
        more_lines=[(9, 0, 2, 1.0, 100.0, 0.0)],
    )
    cube = rows_of(insights.revenue_cube(spark, data_dir))
    assert len(cube) == 16
    assert cube[-5:] == [
        (5, None, "N", None, 101, 1, 1),
        (5, None, "S", None, 10, 1, 1),
        (6, None, None, "Home", 11, 2, 1),
        (6, None, None, "Office", 100, 1, 1),
        (7, None, None, None, 111, 2, 1),
    ]


def test_percentiles_do_not_interpolate(spark, shop_with):
    data_dir = shop_with([make_sale(price=n) for n in range(1, 102)])
    assert rows_of(insights.order_value_percentiles(spark, data_dir)) == [
        ("2024-01", 101, 26, 51, 91, 100)
    ]


def test_rfm_segment_migration(spark, shop_with):
    data_dir = shop_with(
        [
            make_sale(1, "2025-08-08"),
            make_sale(2, "2025-08-09"),
            make_sale(3, "2026-08-08"),
            make_sale(4, "2026-08-09"),
        ]
    )
    assert rows_of(insights.rfm_migration(spark, data_dir)) == [
        ("New", "Loyal Customers", 1, 50),
        ("New", "Potential Loyalists", 1, 50),
        ("Potential Loyalists", "Regular Customers", 1, 100),
    ]


def test_cohort_value_and_customer_movements(spark, shop_with):
    data_dir = shop_with(
        [
            make_sale(1, price=10),
            make_sale(2, price=5),
            make_sale(1, "2024-02-01", 1),
            make_sale(2, "2024-04-01", 4),
        ]
    )
    curve = [row[1:] for row in rows_of(insights.cohort_value_curve(spark, data_dir))]
    assert curve == [(0, 2, 15, 7.5), (1, 2, 1, 8), (2, 2, 0, 8), (3, 2, 4, 10)]
    assert rows_of(insights.customer_movements(spark, data_dir)) == [
        ("2024-01", 2, 2, 0, 0, 0),
        ("2024-02", 1, 0, 1, 0, 1),
        ("2024-03", 0, 0, 0, 0, 1),
        ("2024-04", 1, 0, 0, 1, 0),
    ]


def test_repurchase_intervals_and_rolling_counts(spark, shop_with):
    days = [
        "2024-01-01",
        "2024-01-01 09:00",
        "2024-01-02",
        "2024-01-04",
        "2024-01-09",
        "2024-12-31",
    ]
    data_dir = shop_with([make_sale(day=day) for day in days])
    assert rows_of(insights.repurchase_intervals(spark, data_dir)) == [
        (1, 5, 91.25, 3.5, 357)
    ]
    _, *counts = zip(
        *rows_of(insights.rolling_active_customers(spark, data_dir)), strict=True
    )
    assert [(len(series), sum(series)) for series in counts] == [
        (366, 5),
        (366, 8 + 30 + 1),
        (366, 8 + 181 + 1),
    ]


def test_margins_and_lost_revenue(spark, shop_with):
    price_by_status = {"CANCELLED": 10, "RETURNED": 20, "returned": 30, None: 40}
    sales = [
        make_sale(price=price, units=2, discount=50, status=status)
        for status, price in price_by_status.items()
    ]
    data_dir = shop_with([*sales, make_sale(item=2, price=0)])
    assert rows_of(insights.category_margin(spark, data_dir)) == [
        ("Home", "Light", 100, 100, 32, 68, 68)
    ]
    expected_rates = [("Home", 100, 10, 20, 70, 30), ("Office", 0, 0, 0, 0, None)]
    assert rows_of(insights.cancel_and_return_rates(spark, data_dir)) == expected_rates


def test_abc_classes_use_cumulative_share_of_higher_ranked_products(spark, shop_with):
    prices = [79, *[1] * 21]
    data_dir = shop_with(
        [make_sale(item=n, price=price) for n, price in enumerate(prices)],
        dw_products=[(n, "P", None, None, None) for n in range(23)],
    )
    assert (
        "".join(row[-1] for row in rows_of(insights.product_abc(spark, data_dir)))
        == "AA" + "B" * 15 + "C" * 6
    )


def test_revenue_bridge(spark, shop_with):
    january = [
        make_sale(price=10, units=2),
        make_sale(item=2, price=7),
        make_sale(item=4, price=None),
    ]
    february = [
        make_sale(day="2024-02-01", price=12, units=3),
        make_sale(day="2024-02-01", item=3, price=5),
    ]
    excluded_sales = [make_sale(day=None), make_sale(day="2024-09-01", units=0.004)]
    data_dir = shop_with(
        [*january, *february, make_sale(day="2024-04-01"), *excluded_sales]
    )
    assert rows_of(insights.revenue_bridge(spark, data_dir)) == [
        ("2024-02", 14, 10, 6, 5, -7),
        ("2024-03", -41, 0, 0, 0, -41),
        ("2024-04", 1, 0, 0, 1, 0),
    ]


def test_fulfilment_funnel(spark, shop_with):
    noon = datetime(2024, 1, 15, 12)
    seconds_to_ship = {0: 0, 1: 10.9, 2: 30, 3: -0.5, 9: 5}
    events = [(n, "PLACED", noon, noon) for n in range(10)] + [
        (2, "SHIPPED", noon + timedelta(days=1), noon)
    ]
    events += [
        (n, "SHIPPED", noon + timedelta(seconds=seconds), noon)
        for n, seconds in seconds_to_ship.items()
    ]
    assert rows_of(
        insights.fulfilment_funnel(
            spark, shop_with([make_sale()] * 5, order_status_feed=events)
        )
    ) == [
        (None, "deliver", 4, 0, 0, None, None),
        (None, "ship", 5, 3, 1, 10, 30),
    ]


def test_signup_conversion(spark, shop_with):
    customers = [(n, "C", None, datetime(2024, 1, 10, 23), "VIP") for n in range(6)] + [
        (6, "C", None, None, None)
    ]
    sales = [
        make_sale(0, "2024-01-10"),
        make_sale(1),
        make_sale(1, "2024-03-01"),
        make_sale(2, "2024-01-09"),
        make_sale(3, None),
        make_sale(6),
    ]
    assert rows_of(
        insights.signup_conversion(spark, shop_with(sales, dw_customers=customers))
    ) == [
        (None, None, 1, 1, 100, 0, None),
        ("2024-01", "VIP", 6, 4, 66.67, 1, 2.5),
    ]


def test_export_drift(spark, shop):
    baseline = [("A", 1.0), ("A", 2.0), ("B", 3.0), ("B", 4.0), (None, float("nan"))]
    exported = [("A", 4.0), ("a", 5.0)]
    data_dir = shop(
        dw_products=[
            (n, "P", category, None, cost)
            for n, (category, cost) in enumerate(baseline)
        ],
        raw_products=[
            (n, "P", category, None, cost)
            for n, (category, cost) in enumerate(exported)
        ]
        * 2,
    )
    assert rows_of(export_drift(spark, data_dir).dropna(thresh=3)) == [
        ("products", "category", 0.2, 0, 0.5),
        ("products", "cost_price", 0.2, 0, 0.75),
    ]
