"""Check that merges too large for broadcast joins produce the same results while shuffling few rows."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from ordermill.operators import id_sets
from ordermill.operators.id_sets import IdSet
from ordermill.operators.merge import upsert
from ordermill.quality.cleaning import clean_table
from ordermill.schema import ORDER_ITEMS, ORDERS
from ordermill.sources.tables import read_export, create_small_dataframe
from ordermill.warehouse import ranges
from ordermill.warehouse.merging import MergeTarget
from ordermill.warehouse.monthly_revenue import update_monthly_revenue
from ordermill.warehouse.tables import Warehouse, read_warehouse
from tests.support import rows_of, count_input_rows, count_shuffled_rows, stages_run

JANUARY = datetime(2024, 1, 15)
FEBRUARY = datetime(2024, 2, 15)


def create_orders(spark, start, end, region):
    day = "timestamp_ntz'2024-01-15 12:00:00'"
    return (
        spark.range(start, end, 1, 2)
        .selectExpr("id", "id % 7", day, "'PLACED'", repr(region))
        .toDF(*ORDERS.columns)
    )


@pytest.mark.parametrize("max_pages", [0, 100])
def test_id_set_membership_is_exact_with_and_without_bitmap(
    spark_at_scale, monkeypatch, max_pages
):
    monkeypatch.setattr(id_sets, "MAX_PAGES", max_pages)
    members = [(n,) for n in (-(2**63), -1025, -1, 0, 63, 64, 1023, 1024, 2**63 - 1)]
    non_members = [(n,) for n in (None, -1024, -2, 1, 31, 127, 2048, 2**32)]
    id_set = IdSet.of(
        create_small_dataframe(spark_at_scale, [*members, (None,), (None,)], "id long"),
        "id",
    )
    df = create_small_dataframe(spark_at_scale, members + non_members, "id long")
    assert (id_set.is_bitmap, id_set.has_repeats()) == (max_pages > 0, False)
    assert (rows_of(id_set.inside(df)), rows_of(id_set.outside(df))) == (
        members,
        non_members,
    )


@pytest.mark.parametrize("copies", [1, 2])
def test_upsert_returns_same_rows_with_and_without_change_detection(
    spark_at_scale, copies
):
    target_df = create_small_dataframe(
        spark_at_scale,
        [(1, "a"), (2, "b"), *[(3, "c")] * copies],
        "id long, value string",
    )
    source_df = create_small_dataframe(
        spark_at_scale, [(2, "b"), (3, None), (4, "d")], "id long, value string"
    )
    for compare in (True, False):
        merged_df = upsert(target_df, source_df, "id", compare=compare).drop("outcome")
        assert rows_of(merged_df) == [
            (1, "a"),
            (2, "b"),
            *[(3, None)] * copies,
            (4, "d"),
        ]


def test_merge_does_not_shuffle_retained_or_inserted_rows(spark_at_scale, output):
    target = MergeTarget(
        output, Warehouse.of(orders=create_orders(spark_at_scale, 0, 200_000, "old"))
    )
    incoming = {ORDERS: create_orders(spark_at_scale, 199_000, 320_000, "new")}
    with stages_run(spark_at_scale) as stages, target.merging(incoming) as merge:
        assert merge.counts == [("orders", 120_000, 1000, 0, 199_000, 320_000)]
    assert count_shuffled_rows(stages) < 10_000
    regions_df = (
        target.read().orders.groupBy("region_code").agg(F.min("order_id"), count("*"))
    )
    assert rows_of(regions_df) == [("new", 199_000, 121_000), ("old", 0, 199_000)]


def test_cleaning_shuffles_order_items_only_to_deduplicate(spark_at_scale, shop):
    data_dir = shop(
        raw_products=[(n, "Lamp", None, None, None) for n in range(99)],
        raw_orders=[(n, "1", None, None, None) for n in range(4000)],
        raw_order_items=[(n, n // 4, n % 100, "1", 1.0, "0") for n in range(20_000)],
    )
    with stages_run(spark_at_scale) as stages:
        valid_ids = rows_of(
            clean_table(read_export(spark_at_scale, data_dir), ORDER_ITEMS).select(
                "item_id"
            )
        )
    assert valid_ids == [(n,) for n in range(16_000) if n % 100 < 99]
    assert count_shuffled_rows(stages) < 21_000


def test_resent_unchanged_rows_do_not_update_order_totals(spark_at_scale, output):
    orders_df = create_orders(spark_at_scale, 0, 1000, "old")
    lines_df = (
        spark_at_scale.range(3000)
        .selectExpr("id", "id div 3", "1L", "1D", "2D", "0D")
        .toDF(*ORDER_ITEMS.columns)
    )
    resent = Warehouse.of(
        orders=orders_df,
        order_items=lines_df.withColumn("unit_price", expr("if(item_id = 4, 7D, 2D)")),
    )
    changes_df = update_monthly_revenue(
        resent, output, Warehouse.of(orders=orders_df, order_items=lines_df)
    )
    assert rows_of(changes_df) == [("2024-01", 6000, 6005, 5)]
    totals_df = spark_at_scale.read.parquet(f"{output}/slot-0/dw_order_totals.parquet")
    assert rows_of(
        totals_df.filter("outcome <> 'kept'").select("order_id", "revenue")
    ) == [(1, 11)]


def test_revenue_update_reuses_id_sets_across_steps(spark_at_scale, shop, output):
    def create_warehouse(ids, day):
        orders = [(n, 1, day, None, None) for n in ids]
        lines = [(n, n, 1, 1.0, 2.0, 0.0) for n in ids]
        return read_warehouse(
            spark_at_scale, shop(dw_orders=orders, dw_order_items=lines)
        )

    seed = create_warehouse(range(5000), JANUARY)
    incoming = create_warehouse(range(4990, 5020), FEBRUARY)
    with stages_run(spark_at_scale) as stages:
        changes_df = update_monthly_revenue(incoming, output, seed)
    assert rows_of(changes_df) == [
        ("2024-01", 10_000, 9980, -20),
        ("2024-02", None, 60, 60),
    ]
    assert count_input_rows(stages) < 19 * 5000


def test_merge_scans_unaffected_ranges_only_when_counts_are_requested(
    spark_at_scale, output, monkeypatch
):
    monkeypatch.setattr(ranges, "ROWS_PER_RANGE", 500)
    target = MergeTarget(
        output, Warehouse.of(orders=create_orders(spark_at_scale, 0, 10_000, "old"))
    )
    for region in ("first", "second"):
        incoming = {ORDERS: create_orders(spark_at_scale, 0, 10, region)}
        with stages_run(spark_at_scale) as stages, target.merging(incoming) as merge:
            assert list(merge.ranges[ORDERS].fresh) == [0]
    assert count_input_rows(stages) < 10_000 - 500
    assert merge.counts == [("orders", 0, 10, 0, 9990, 10_000)]


@pytest.mark.parametrize("max_pages", [0, 100])
def test_revenue_update_handles_duplicate_and_null_ids(
    spark_at_scale, shop, output, monkeypatch, max_pages
):
    monkeypatch.setattr(id_sets, "MAX_PAGES", max_pages)

    def create_warehouse(day, order_ids, lines):
        data_dir = shop(
            dw_orders=[(order_id, 1, day, None, None) for order_id in order_ids],
            dw_order_items=[
                (item_id, order_id, 1, 1.0, price, 0.0)
                for item_id, order_id, price in lines
            ],
        )
        return read_warehouse(spark_at_scale, data_dir)

    seed = create_warehouse(
        JANUARY,
        [1, 1, 2, None],
        [(1, 1, 1.0), (2, 2, 10.0), (2, 2, 10.0), (3, None, 5.0)],
    )
    incoming = create_warehouse(
        FEBRUARY, [1, 3, 3, None], [(2, 2, 100.0), (4, 3, 1000.0), (None, 3, None)]
    )
    changes_df = update_monthly_revenue(incoming, output, seed)
    assert rows_of(changes_df) == [
        ("2024-01", 22, 100, 78),
        ("2024-02", None, 2002, 2002),
    ]
    merged = read_warehouse(spark_at_scale, output)
    assert rows_of(merged.orders.select("order_id")) == [
        (n,) for n in (None, 1, 1, 2, 3, 3)
    ]
    assert rows_of(merged.order_items.select("item_id")) == [
        (n,) for n in (None, 1, 2, 2, 3, 4)
    ]

    changes_df = update_monthly_revenue(create_warehouse(None, [], []), output, seed)
    assert rows_of(changes_df) == [("2024-01", 100, 100, 0), ("2024-02", 2002, 2002, 0)]
