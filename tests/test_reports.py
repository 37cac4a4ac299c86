"""Tests for reports on minimal datasets with hand-calculated expected values. The customer data is synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from ordermill.analyses.aggregations import category_revenue, monthly_revenue
from ordermill.reports import queries
from ordermill.reports.catalog import REPORT_NAMES
from ordermill.reports.rendering import render_table
from ordermill.warehouse.tables import read_warehouse
from tests.support import rows_of

NAME = 'Zoë "Z",\n李'


@pytest.fixture
def lone_sale(shop) -> str:
    """Write a dataset with a single sale: three units at 249.99 with a 15% discount, for a total of 637.4745."""
    return shop(
        dw_customers=[(7, NAME, None, None, None)],
        dw_products=[(4, "Desk Lamp", "Household", None, 100.0)],
        dw_orders=[(1, 7, datetime(2025, 3, 2, 9), "DELIVERED", "COAST")],
        dw_order_items=[(1, 1, 4, 3.0, 249.99, 15.0)],
    )


def document(output: str, name: str):
    return json.loads(Path(output, f"{name}.json").read_text(encoding="utf-8"))


def test_dashboard_feed_for_single_sale(spark, lone_sale, output):
    queries.dashboard_feed(spark, lone_sale, output=output)
    assert {
        name: document(output, f"report/{name}")["rows"]
        for name in document(output, "reports")["reports"]
    } == {
        "revenue": [["2025-03", 637.47]],
        "top_customers": [[7, NAME, 637.47]],
        "top_products": [[4, "Desk Lamp", 637.47, 3]],
        "aov": [[637.47, 637.47, 637.47, 1]],
        "segments": [["One-Time", 1]],
        "rfm": [["Potential Loyalists", 1, 637.47]],
        "retention": [["2025-03", 0, 1, 1, 100]],
        "category": [["Household", 637.47]],
    }
    assert list(document(output, "overview").values()) == [1, 1, 637.47, 637.47, 1]


def test_empty_reports_overwrite_previous_output_and_keep_headers(
    spark, lone_sale, empty_shop, output
):
    for folder in (lone_sale, empty_shop):
        queries.dashboard_feed(spark, folder, output=output)
        digest = queries.publish_reports(spark, folder, output=output)
    assert rows_of(digest) == [("aov", 1, "all", None)]
    assert document(output, "report/revenue") == {
        "headers": ["Month", "Revenue"],
        "rows": [],
    }
    assert document(output, "report/aov")["rows"] == [[None, None, None, 0]]
    assert document(output, "overview")["total_revenue"] is None
    assert [part.read_text() for part in Path(output, "revenue").glob("*.csv")] == [
        "Line,Month,Revenue\n"
    ]


def test_only_requested_report_is_written(spark, lone_sale, output):
    queries.publish_reports(spark, lone_sale, report="category", output=output)
    assert [part.read_text() for part in Path(output).rglob("*.csv")] == [
        "Line,Category,Revenue\n1,Household,637.47\n"
    ]


def test_future_orders_are_included_unless_filtered_out(spark, shop):
    as_of = datetime(2025, 3, 2)
    folder = shop(
        dw_products=[(4, "Desk Lamp", "Household", None, None)],
        dw_orders=[
            (n, 7, ts, None, None)
            for n, ts in enumerate([as_of, None, datetime(2025, 4, 1)])
        ],
        dw_order_items=[(n, n, 4, 1.0, 10.0**n, 0.0) for n in range(4)],
    )
    warehouse = read_warehouse(spark, folder)
    assert rows_of(category_revenue(warehouse)) == [("Household", 1111)]
    assert rows_of(category_revenue(warehouse.without_future_orders(as_of))) == [
        ("Household", 1011)
    ]
    assert rows_of(monthly_revenue(warehouse.without_future_orders(as_of))) == [
        (None, 10),
        ("2025-03", 1),
    ]


def test_unknown_report_raises_error_listing_valid_names(spark, empty_shop):
    with pytest.raises(ValueError, match=", ".join(REPORT_NAMES)):
        queries.publish_reports(spark, empty_shop, report="profit")


def test_rendering():
    assert render_table(
        ["Name", "Value"], [("a|b\nc", 1234.5), (None, 0.00123), ("d", 7)]
    ).splitlines() == [
        "| Name   | Value    |",
        "| ------ | -------- |",
        r"| a\|b c | 1,234.50 |",
        "|        |  0.00123 |",
        "| d      |        7 |",
    ]
