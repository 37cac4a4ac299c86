"""Tests for cleaning rules on handcrafted rows. All names, emails and invalid values are synthetic."""

from datetime import datetime

from ordermill.quality import queries
from ordermill.quality.cleaning import clean_export
from ordermill.quality.defects import build_export_with_defects
from ordermill.warehouse.tables import read_warehouse
from tests.awkward import generate_edge_case_shop
from tests.support import collect_counts, rows_of

DAY = datetime(2024, 1, 1)


def test_orders_after_as_of_time_are_flagged_and_kept(spark, shop):
    dates = ["2024-06-01 00:00:00", "2024-07-01 00:00:00", "1-8-2024", None]
    folder = shop(
        raw_orders=[(n, "1", date, "PLACED", "METRO") for n, date in enumerate(dates)]
    )
    as_of = datetime(2024, 7, 1)

    flags = queries.clean_orders(spark, folder, as_of=as_of).select(
        "order_id", "is_future_dated"
    )
    assert rows_of(flags) == [(0, False), (1, False), (2, True), (3, False)]
    assert (
        collect_counts(queries.validate_raw(spark, folder, as_of=as_of))[
            "orders", "future_dated_orders"
        ]
        == 1
    )


def test_only_identical_raw_rows_are_deduplicated(spark, shop):
    names = ["desk lamp", "desk lamp", "  DESK LAMP "]
    folder = shop(raw_products=[(1, name, None, None, None) for name in names])
    assert (
        rows_of(queries.clean_products(spark, folder))
        == [(1, "Desk Lamp", None, None, None)] * 2
    )


def test_order_item_rejection_reason_is_first_failed_check(spark, shop):
    folder = shop(
        raw_orders=[(1, None, None, None, None), (1, "2", None, None, None)],
        raw_products=[(1, "Lamp", None, None, None)] * 2,
        raw_order_items=[
            (1, 9, 9, "abc", 1.0, "0"),
            (2, None, 9, "1", 1.0, "0"),
            (3, 1, 9, "1", 1.0, "150"),
            (4, 1, 1, "-3", None, "150%"),
            (5, 1, 1, "0", 1.0, "-5"),
        ],
    )
    assert rows_of(
        queries.rejected_order_items(spark, folder).select("item_id", "reason")
    ) == [
        (1, "unparseable_numeric"),
        (2, "orphaned_order_id"),
        (3, "invalid_product_id"),
    ]
    assert rows_of(queries.clean_order_items(spark, folder)) == [
        (4, 1, 1, -3, None, 100),
        (5, 1, 1, 0, 1, -5),
    ]


def test_duplicating_rows_changes_only_duplicate_counts(spark, shop, awkward):
    tables = generate_edge_case_shop()
    expected = dict(collect_counts(queries.clean_raw(spark, awkward)))
    for table in ("customers", "products", "orders", "order_items"):
        expected[table, "duplicate_rows_removed"] += len(tables[f"raw_{table}"])
    duplicated_shop = shop(
        **{name: [*reversed(rows), *rows] for name, rows in tables.items()}
    )
    assert collect_counts(queries.clean_raw(spark, duplicated_shop)) == expected


def test_cleaning_detects_injected_defects(spark, shop, output):
    ids = range(1, 1001)
    folder = shop(
        dw_customers=[(n, "Ana Ito", f"user{n}@example.com", DAY, "VIP") for n in ids],
        dw_products=[(n, "Desk Lamp", None, None, 1.0) for n in ids],
        dw_orders=[(n, n, DAY, "PLACED", "METRO") for n in ids],
        dw_order_items=[(n, n, n, 2.0, 5.0, 10.0) for n in ids],
    )
    check_counts = collect_counts(
        clean_export(build_export_with_defects(read_warehouse(spark, folder)), output)
    )
    assert {check: count for (_, check), count in check_counts.items()} == {
        "duplicate_rows_removed": 4,
        "invalid_emails_flagged": 20,
        "product_names_normalized": 285,
        "missing_customer_id_flagged": 50,
        "date_format_fixed": 83,
        "future_dated_orders_flagged": 1,
        "unparseable_numeric_rows_dropped": 3,
        "orphaned_order_id_rows_dropped": 1,
        "invalid_product_id_rows_dropped": 11,
        "discount_over_100_capped": 4,
    }


def test_duplicate_accounts_are_grouped_transitively_across_match_rules(spark, shop):
    accounts = [
        (5, "Ana Ito", "ana@example.com", DAY),
        (3, "Bo Lund", " ANA@example.com", DAY),
        (8, "bo lund\u00a0", None, DAY.replace(hour=9)),
        (1, "Bo Lund", "no address", None),
        (2, " ", "no address", DAY),
        (4, "", None, DAY),
    ]
    groups = queries.duplicate_customer_groups(
        spark, shop(dw_customers=[(*account, None) for account in accounts])
    )
    assert rows_of(groups) == [
        (1, 1, 1),
        (2, 2, 1),
        (3, 3, 3),
        (4, 4, 1),
        (5, 3, 3),
        (8, 3, 3),
    ]
