"""Sketch estimates match the exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from ordermill.analyses.plain_sql import ORDER_VALUES, PURCHASES, RFM_BASE
from ordermill.functions.plain_sql import rounded
from ordermill.sketches import estimates, queries
from tests.support import assert_same_rows, rows_of, run_sql


@pytest.fixture(params=["medium_shop", "awkward", "empty_shop"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_customers(spark, folder):
    exact = run_sql(
        folder,
        """SELECT grouping(month, region_code), month, region_code, count(*), count(DISTINCT customer_id)
           FROM (SELECT *, strftime(order_date, '%Y-%m') AS month FROM dw_orders WHERE customer_id IS NOT NULL)
           GROUP BY CUBE (month, region_code) HAVING count(*) > 0""",
    )
    for actual, expected in zip(
        rows_of(queries.approx_active_customers(spark, folder)),
        rows_of(exact),
        strict=True,
    ):
        assert actual[:-1] == expected[:-1]
        assert abs(actual[-1] - expected[-1]) <= max(2, 0.05 * expected[-1])


def test_merged_sketches_do_not_double_count_customers(spark):
    batch1, batch2 = (
        spark.range(start, start + 300_000).selectExpr(
            "id AS customer_id",
            "TIMESTAMP_NTZ '2024-01-01' AS order_date",
            "'METRO' AS region_code",
        )
        for start in (0, 100_000)
    )
    totals = estimates.active_customers(
        estimates.customer_sketches(batch1).union(estimates.customer_sketches(batch2))
    )
    assert totals.filter("total_mask = 3").first().customers_estimate == pytest.approx(
        400_000, rel=0.05
    )


def test_order_value_quantiles(spark, folder):
    query = f"SELECT region_code, list({rounded('amount')} ORDER BY amount) FROM ({ORDER_VALUES})"
    values = dict(
        rows_of(run_sql(folder, f"{query} WHERE amount IS NOT NULL GROUP BY ALL"))
    )
    actual = rows_of(queries.approx_order_value_quantiles(spark, folder))

    assert [row[:2] for row in actual] == [
        (region, p) for region in values for p in (5, 25, 50, 75, 95, 99)
    ]
    for region, percentile, count, value in actual:
        ranks = range(
            bisect_left(values[region], value) + 1,
            bisect_right(values[region], value) + 1,
        )
        assert count == len(values[region])
        assert any(
            abs(rank - percentile * count / 100) <= 0.001 * count + 1 for rank in ranks
        )


def test_rfm_scores(spark, folder):
    scored = queries.approx_rfm_scores(spark, folder)
    assert_same_rows(
        scored.drop("r_score", "f_score", "m_score"), run_sql(folder, RFM_BASE)
    )

    for metric_exprs in (
        ("recency_days", "6 - r_score"),
        ("frequency", "f_score"),
        ("monetary", "m_score"),
    ):
        rows = rows_of(scored.selectExpr(*metric_exprs))
        values = [value for value, _ in rows if value is not None]
        quintiles = dict(rows)
        assert len(quintiles) == len(set(rows))
        assert quintiles.pop(None, None) is None
        assert list(quintiles.values()) == sorted(quintiles.values())
        for value, quintile in quintiles.items():
            pct_rank = bisect_left(values, value) / len(values)
            tolerance = 0.01 + 1 / len(values)
            assert (
                max(1, 1 + 5 * (pct_rank - tolerance) // 1)
                <= quintile
                <= min(5, 1 + 5 * (pct_rank + tolerance) // 1)
            )


def assert_heavy_hitters(
    actual: list[tuple], exact_counts: dict[int, int], total: int
) -> None:
    assert {
        product for product, count in exact_counts.items() if count >= 0.005 * total
    } <= {row[0] for row in actual}
    for product, estimate, purchases in actual:
        assert purchases == total
        assert exact_counts[product] >= 0.004 * total
        assert abs(estimate - exact_counts[product]) <= 0.001 * total


def test_heavy_hitter_products(spark, folder):
    counts = dict(
        rows_of(
            run_sql(
                folder, f"SELECT product_id, count(*) FROM ({PURCHASES}) GROUP BY ALL"
            )
        )
    )
    assert_heavy_hitters(
        rows_of(queries.approx_heavy_products(spark, folder)),
        counts,
        sum(counts.values()),
    )


@pytest.mark.parametrize(
    "place",
    ["id", "999999 - id", "id * 7919 % 1000000"],
    ids=["first", "last", "scattered"],
)
def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, place):
    id_expr = "CASE WHEN n < 5000 THEN -1 WHEN n < 8999 THEN -2 WHEN n < 308999 THEN -3 ELSE n END AS product_id"
    items = (
        spark.range(0, 10**6, numPartitions=5)
        .selectExpr(f"{place} AS n")
        .selectExpr(id_expr, "1D AS quantity")
    )
    assert_heavy_hitters(
        rows_of(estimates.find_heavy_hitter_products(items)),
        {-1: 5000, -2: 3999, -3: 300_000},
        10**6,
    )
