"""Test idempotency and crash recovery of warehouse writes. All names and emails are fictional."""

from datetime import datetime
from pathlib import Path

import pytest

from ordermill.analyses.queries import monthly_revenue
from ordermill.plans.deliveries import IncrementalLoader
from ordermill.reports.publishing import publish_reports, build_report_digest
from ordermill.schema import TABLES
from ordermill.sources import files
from ordermill.sources.tables import write_parquet
from ordermill.warehouse import facts, loading, marts, plain_sql, queries, ranges
from ordermill.warehouse.tables import read_warehouse
from tests.support import assert_same_rows, rows_of, run_sql

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 15) for month in (1, 2, 3))


def crash_before_snapshot_commit(monkeypatch, job):
    def fail(*_):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(files, "write_text", fail)
        job()


def test_rejected_rows_are_quarantined_with_violated_constraints(spark, shop, output):
    customers = [
        (1, "Ana", "VIP"),
        (2, "Bo", "VIP"),
        (2, "Bob", "VIP"),
        (3, None, "vip"),
    ]
    input_dir = shop(
        raw_customers=[
            (key, name, "a@example.com", None, customer_type)
            for key, name, customer_type in customers
        ]
    )
    queries.load_warehouse(spark, input_dir, output=output)

    rejected_df = spark.read.parquet(f"{output}/quarantine/customers")
    assert rows_of(rejected_df.select("customer_id", "broken_constraints")) == [
        (2, "primary_key:customer_id"),
        (2, "primary_key:customer_id"),
        (3, "not_null:customer_name, allowed_values:customer_type"),
    ]
    loaded_df = read_warehouse(spark, f"{output}/warehouse", with_flags=True).customers
    assert rows_of(loaded_df.select("customer_id", "email_valid")) == [(1, 1)]


def test_failed_load_leaves_existing_warehouse_intact(
    spark, awkward, small_shop, output, monkeypatch
):
    row_counts = {
        table: count
        for table, count, _ in rows_of(
            queries.load_warehouse(spark, awkward, output=output)
        )
    }

    def fail_on_order_items(df, path):
        if "order_items" in path:
            raise OSError("disk full")
        return write_parquet(df, path)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(loading, "write_parquet", fail_on_order_items)
        queries.load_warehouse(spark, small_shop, output=output)
    warehouse = read_warehouse(spark, f"{output}/warehouse")
    assert {table.name: warehouse[table].count() for table in TABLES} == row_counts
    rerun_df = queries.load_warehouse(spark, small_shop, output=output)
    assert_same_rows(rerun_df, queries.load_warehouse(spark, small_shop))


def test_merge_is_idempotent_and_matches_incremental_revenue(spark, awkward, output):
    first_run = rows_of(queries.merge_export(spark, awkward, output=output))
    assert rows_of(queries.merge_export(spark, awkward, output=output)) == [
        (table, 0, 0, inserted + updated + unchanged, kept, total)
        for table, inserted, updated, unchanged, kept, total in first_run
    ]
    incremental_df = queries.incremental_monthly_revenue(spark, awkward).selectExpr(
        "year_month", "revenue_after AS revenue"
    )
    recomputed_df = monthly_revenue(spark, f"{output}/warehouse")
    assert_same_rows(
        incremental_df.dropna(subset="revenue"), recomputed_df.dropna(subset="revenue")
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (queries.merge_export, plain_sql.MERGE_COUNTS),
        (queries.upsert_orders, plain_sql.MERGED_ORDERS),
        (queries.customer_versions, plain_sql.CUSTOMER_VERSIONS),
        (queries.incremental_monthly_revenue, plain_sql.MONTHLY_REVENUE_CHANGES),
    ],
    ids=["all tables", "orders", "customer versions", "monthly revenue"],
)
def test_merge_is_applied_once_after_crash_before_commit(
    spark, awkward, output, monkeypatch, job, expected
):
    crash_before_snapshot_commit(
        monkeypatch, lambda: job(spark, awkward, output=output)
    )
    assert_same_rows(job(spark, awkward, output=output), run_sql(awkward, expected))


def test_upsert_orders_is_idempotent(spark, awkward, output):
    first_run = (
        queries.upsert_orders(spark, awkward, output=output).drop("outcome").toArrow()
    )
    second_run = queries.upsert_orders(spark, awkward, output=output)
    assert_same_rows(second_run.drop("outcome"), first_run)
    assert rows_of(second_run.select("outcome").distinct()) == [
        ("kept",),
        ("unchanged",),
    ]


def test_scd2_adds_one_version_per_customer_change(spark, shop, output):
    for name, as_of in [("Ana B", JANUARY), ("Ana B", FEBRUARY), ("Ana C", MARCH)]:
        input_dir = shop(
            dw_customers=[(1, "Ana A", None, None, None)],
            raw_customers=[(1, name, None, None, None)],
        )
        history = queries.customer_versions(
            spark, input_dir, as_of=as_of, output=output
        )
    assert rows_of(
        history.select(
            "version_no", "customer_name", "valid_from", "valid_to", "is_current"
        )
    ) == [
        (1, "Ana A", None, JANUARY, False),
        (2, "Ana B", JANUARY, MARCH, False),
        (3, "Ana C", MARCH, None, True),
    ]


def test_incremental_revenue_counts_moved_updated_and_newly_matched_items_once(
    spark, shop, output
):
    input_dir = shop(
        dw_orders=[(1, 1, JANUARY, None, None), (2, 1, FEBRUARY, None, None)],
        dw_order_items=[
            (n, order_id, 1, 1.0, 10.0**n, 0.0)
            for n, order_id in enumerate([1, 2, 2, 3])
        ],
        raw_products=[(1, "Lamp", None, None, None)],
        raw_orders=[(1, "1", "15-3-2024", None, None), (3, "1", None, None, None)],
        raw_order_items=[(2, 1, 1, "2", 100.0, "0")],
    )
    for _ in range(2):
        assert rows_of(
            queries.incremental_monthly_revenue(spark, input_dir, output=output)
        ) == [
            (None, None, 1000, 1000),
            ("2024-01", 1, None, -1),
            ("2024-02", 110, 10, -100),
            ("2024-03", None, 201, 201),
        ]


def test_incremental_revenue_matches_full_recompute_after_each_export(
    spark, shop, output, monkeypatch
):
    monkeypatch.setattr(ranges, "ROWS_PER_RANGE", 1)
    base_tables = {
        "dw_orders": [(1, 1, JANUARY, None, None), (2, 1, JANUARY, None, None)],
        "dw_order_items": [
            (1, 1, 1, 1.0, 100.0, 0.0),
            (2, 1, 1, 1.0, 1.0, 0.0),
            (3, 2, 1, 1.0, 10.0, 0.0),
        ],
        "raw_products": [(1, "Lamp", None, None, None)],
    }
    repriced, moved = (
        shop(
            **base_tables,
            raw_orders=[(order_id, "1", order_date, None, None)],
            raw_order_items=[(1, order_id, 1, "1", price, "0")],
        )
        for order_id, order_date, price in [
            (1, "15-2-2024", 200.0),
            (9, "15-3-2024", 300.0),
        ]
    )
    expected = {
        repriced: [("2024-01", 10), ("2024-02", 201)],
        moved: [("2024-01", 10), ("2024-02", 1), ("2024-03", 300)],
    }

    for step, export in enumerate([repriced, moved, moved, repriced]):
        if step == 1:
            crash_before_snapshot_commit(
                monkeypatch,
                lambda: queries.incremental_monthly_revenue(
                    spark, moved, output=output
                ),
            )
        changes = queries.incremental_monthly_revenue(spark, export, output=output)
        assert (
            rows_of(changes.select("year_month", "revenue_after").dropna())
            == expected[export]
        )
        assert (
            rows_of(monthly_revenue(spark, f"{output}/monthly_revenue"))
            == expected[export]
        )


def test_merge_does_not_rewrite_unaffected_partitions(spark, shop, output, monkeypatch):
    monkeypatch.setattr(ranges, "ROWS_PER_RANGE", 10)
    existing_orders = [(n, 1, None, None, "old") for n in range(40)]
    regions = dict.fromkeys(range(40), "old")
    listings = set()
    for step, order_ids in enumerate([(12, 45), (25,), (), (13, 25, 2**62), (-70,)]):
        input_dir = shop(
            dw_orders=existing_orders,
            raw_orders=[(n, "1", None, None, f"step {step}") for n in order_ids],
        )
        regions |= dict.fromkeys(order_ids, f"step {step}")
        merged_df = queries.upsert_orders(spark, input_dir, output=output)
        assert rows_of(merged_df.select("order_id", "region_code")) == sorted(
            regions.items()
        )
        assert rows_of(merged_df.filter("outcome <> 'kept'").select("order_id")) == [
            (n,) for n in order_ids
        ]
        listings.add(frozenset(Path(output).glob("orders/*/*/id_range=[03]/*.parquet")))
    assert [len(listing) for listing in listings] == [2]


def test_incremental_load_is_applied_once_after_crash_or_replay(
    spark, shop, output, monkeypatch
):
    input_dir = shop(
        dw_customers=[(1, "Ana", None, None, None)],
        raw_customers=[(1, "Ana B", None, None, None), (2, None, None, None, None)],
        raw_products=[(1, "Lamp", None, None, None)],
        raw_orders=[(1, "1", "15-2-2024", None, None)],
        raw_order_items=[(1, 1, 1, "2", 5.0, "0")],
    )
    loader = IncrementalLoader(output, read_warehouse(spark, input_dir))
    crash_before_snapshot_commit(monkeypatch, lambda: loader.apply_export(input_dir))
    assert loader.apply_export(input_dir) == loader.apply_export(input_dir) == 1
    assert rows_of(
        loader.digest(1)
        .filter("report IN ('revenue', 'versions')")
        .select("label", "figure")
    ) == [
        ("1", 1),
        ("2", 1),
        ("2024-02", 10),
    ]
    assert spark.read.parquet(f"{output}/staging/quarantine/customers").count() == 1


def warehouse_with_lines(spark, shop, lines):
    input_dir = shop(
        dw_customers=[(1, "Ana", None, None, None)],
        dw_products=[(1, "Lamp", None, None, None)],
        dw_orders=[
            (n, 1, order_date, None, None)
            for n, order_date in enumerate([JANUARY, FEBRUARY, MARCH, None], 1)
        ],
        dw_order_items=[
            (item_id, order_id, 1, quantity, price, 0.0)
            for item_id, order_id, quantity, price in lines
        ],
    )
    return read_warehouse(spark, input_dir)


def test_incremental_reports_from_order_totals_match_full_recompute(
    spark, shop, output, monkeypatch
):
    existing_lines = [
        (1, 1, 1.0, 5.0),
        (2, 2, 1.0, 6.0),
        (3, 3, 1.0, 7.0),
        (4, 3, 1.0, 8.0),
        (5, None, 1.0, 9.0),
    ]
    returned = (1, 1, -1.0, 5.0)
    unpriced = (2, 2, 1.0, None)
    free = (3, 3, 1.0, 0.0)
    moved = (4, 4, 1.0, 8.0)
    calls = []
    original_order_totals = facts.order_totals
    monkeypatch.setattr(
        facts,
        "order_totals",
        lambda lines: calls.append(lines) or original_order_totals(lines),
    )

    loader = IncrementalLoader(
        output, warehouse_with_lines(spark, shop, existing_lines)
    )
    loader.apply(warehouse_with_lines(spark, shop, [returned, unpriced, free, moved]))
    assert len(calls) == 1, "only the seed's lines are summed by order"

    recomputed_dir = f"{output}/recomputed"
    publish_reports(read_warehouse(spark, f"{output}/warehouse"), recomputed_dir)
    assert_same_rows(
        build_report_digest(spark, loader.reports_folder(1)),
        build_report_digest(spark, recomputed_dir),
    )


@pytest.mark.parametrize(
    ("odd_id", "revenues"), [(1, [200, 1200]), (None, [100])], ids=["repeated", "null"]
)
def test_reports_match_order_items_after_duplicate_or_null_item_id(
    spark, shop, output, odd_id, revenues
):
    loader = IncrementalLoader(
        output,
        warehouse_with_lines(spark, shop, [(1, 1, 1.0, 1.0), (odd_id, 1, 1.0, 10.0)]),
    )
    for item_id, revenue in enumerate(revenues, 1):
        batch_id = loader.apply(
            warehouse_with_lines(spark, shop, [(item_id, 1, 10.0, 10.0**item_id)])
        )
        revenue_df = (
            loader.digest(batch_id)
            .filter("report = 'revenue'")
            .select("label", "figure")
        )
        assert rows_of(revenue_df) == [("2024-01", revenue)]


def test_overwrites_single_month_partition_of_order_facts(spark, shop, output):
    orders = [
        (1, 1, JANUARY, None, None),
        (2, 1, FEBRUARY, None, None),
        (3, 1, None, None, None),
    ]
    old_dir, new_dir = (
        shop(
            dw_orders=orders,
            dw_order_items=[(n, n, 1, 1.0, price, 0.0) for n in (1, 2, 3)],
        )
        for price in (5.0, 7.0)
    )
    for _ in range(2):
        queries.write_order_facts(spark, old_dir, output=output)
    path = f"{output}/order_facts"
    marts.replace_order_facts_month(read_warehouse(spark, new_dir), output, 2024, 2)

    assert Path(path, "year_month=2024-01").is_dir()
    assert rows_of(spark.read.parquet(path).select("order_id", "order_value")) == [
        (1, 5),
        (2, 7),
        (3, 5),
    ]


def test_reverting_to_previous_status_starts_new_period(spark, shop):
    changes = [
        ("SHIPPED", JANUARY),
        ("PLACED", JANUARY),
        ("SHIPPED", FEBRUARY),
        ("PLACED", MARCH),
        ("lost", MARCH),
    ]
    input_dir = shop(order_status_feed=[(1, *change, MARCH) for change in changes])
    assert rows_of(queries.order_status_history(spark, input_dir)) == [
        (1, 1, "PLACED", JANUARY, JANUARY),
        (1, 2, "SHIPPED", JANUARY, MARCH),
        (1, 3, "PLACED", MARCH, None),
    ]
