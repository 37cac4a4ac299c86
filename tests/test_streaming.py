"""Test that streaming results are independent of batch size, arrival order, restarts and failures."""

import os
import time
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from ordermill.quality import plain_sql as quality
from ordermill.schema import ORDERS
from ordermill.sources.tables import create_small_dataframe
from ordermill.streaming import plain_sql
from ordermill.streaming.cleaning import CleanOrderItems, CleanOrders
from ordermill.streaming.runtime import StreamJob
from ordermill.streaming.sales import CustomerSegments, DailyRevenue, OrderTotals
from ordermill.streaming.statuses import (
    HourlyStatusCounts,
    OrderStatus,
    UnshippedOrders,
)
from ordermill.streaming.tables import KeyedTable, newest, sum_by_key
from ordermill.warehouse.plain_sql import VALID_STATUS_EVENTS
from tests.awkward import generate_edge_case_shop
from tests.support import add_file, assert_same_rows, rows_of, run_sql

FEED = "order_status_feed"
NOON = datetime(2026, 5, 1, 12)

REJECTED_STATUS_EVENTS = f"""
    WITH usable AS (SELECT * EXCLUDE (stage) FROM ({VALID_STATUS_EVENTS}))
    SELECT *, 'unusable_notice' AS reason FROM (FROM {FEED} EXCEPT ALL FROM usable)
    UNION ALL SELECT *, 'unknown_order' FROM usable ANTI JOIN dw_orders USING (order_id)"""

# Job class -> (streaming source tables, expected result SQL, expected SQL for each additional output table).
CASES = {
    CleanOrders: (["raw_orders"], quality.CLEAN_ORDERS, {}),
    CleanOrderItems: (
        ["raw_order_items"],
        plain_sql.LINE_OUTCOMES,
        {
            "order_items": quality.CLEAN_ORDER_ITEMS,
            "quarantine": quality.REJECTED_ORDER_ITEMS,
        },
    ),
    DailyRevenue: (["dw_order_items"], plain_sql.DAILY_REVENUE, {}),
    OrderTotals: (["dw_orders", "dw_order_items"], plain_sql.ORDER_TOTALS, {}),
    CustomerSegments: (["dw_orders"], plain_sql.CUSTOMER_SEGMENTS, {}),
    OrderStatus: (
        [FEED],
        plain_sql.ORDER_STATUS,
        {"quarantine": REJECTED_STATUS_EVENTS},
    ),
    HourlyStatusCounts: ([FEED], plain_sql.HOURLY_STATUS_COUNTS, {}),
    UnshippedOrders: ([FEED], plain_sql.UNSHIPPED_ORDERS, {}),
}


def hours_after_noon(count: float) -> datetime:
    return NOON + timedelta(hours=count)


def crash_before_checkpoint(job: StreamJob) -> None:
    """Fail a job after it writes a micro-batch but before it commits the checkpoint."""
    original_store = job.store

    def store_and_fail(batch, batch_id):
        original_store(batch, batch_id)
        raise OSError("power cut")

    job.store = store_and_fail
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.run()


@pytest.mark.parametrize("job_class", CASES)
def test_out_of_order_batches_match_reference_sql_after_crash(
    spark, shop, output, job_class
):
    source_tables, expected_sql, extra_outputs = CASES[job_class]
    tables = generate_edge_case_shop(seed=1)
    shuffled_rows = {
        name: Random(0).sample(tables[name], len(tables[name]))
        for name in source_tables
    }
    input_dir = shop(
        **{name: rows for name, rows in tables.items() if name not in source_tables}
    )

    for batch_index in range(3):
        for name, rows in shuffled_rows.items():
            add_file(input_dir, name, rows[batch_index::3])
        job = job_class(spark, input_dir, output)
        if batch_index == 1:
            crash_before_checkpoint(job)
        else:
            job.run()

    assert_same_rows(
        job_class(spark, input_dir, output).run(), run_sql(input_dir, expected_sql)
    )
    for name, sql in extra_outputs.items():
        assert_same_rows(getattr(job, name).read(), run_sql(input_dir, sql))


def test_alert_fires_after_deadline_and_is_retracted_by_late_event(
    spark, tmp_path, output
):
    def process_event(*event) -> list[tuple]:
        add_file(tmp_path, FEED, [event])
        return rows_of(UnshippedOrders(spark, str(tmp_path), output).run())

    add_file(tmp_path, "order_status_feed", [])
    assert rows_of(UnshippedOrders(spark, str(tmp_path), output).run()) == []
    assert process_event(1, "PLACED", NOON, hours_after_noon(72)) == []
    assert process_event(None, None, None, hours_after_noon(73)) == [(1, NOON, None)]
    assert process_event(1, "DELIVERED", hours_after_noon(80), hours_after_noon(1)) == [
        (1, NOON, hours_after_noon(80))
    ]
    assert process_event(1, "SHIPPED", hours_after_noon(72), hours_after_noon(90)) == []


def test_on_time_duplicate_reclassifies_late_status_change(spark, tmp_path, output):
    counts = []
    for delay_hours in (25, 30, 24, 1):
        add_file(
            tmp_path,
            FEED,
            [(1, "PLACED", hours_after_noon(0.5), hours_after_noon(0.5 + delay_hours))],
        )
        counts += rows_of(HourlyStatusCounts(spark, str(tmp_path), output).run())
    assert counts == [(NOON, "PLACED", 0, 1)] * 2 + [(NOON, "PLACED", 1, 0)] * 2


def test_processes_file_with_old_modification_time(spark, tmp_path, output):
    for order_id in range(3):
        add_file(tmp_path, "dw_orders", [(order_id, 7, NOON, None, None)])
        if order_id == 2:
            os.utime(tmp_path / "dw_orders.parquet" / "part-2.parquet", (10**9, 10**9))
        segments = CustomerSegments(spark, str(tmp_path), output).run()
    assert segments.first().order_count == 3


def test_streams_orders_from_csv(spark, tmp_path, output):
    (tmp_path / "raw_orders.csv").mkdir()
    for day, lines in enumerate(
        ["1,7,1-5-2026,PLACED,\n", '1,7,1-5-2026,PLACED,\n2,NULL,,,"A,B"\n']
    ):
        (tmp_path / "raw_orders.csv" / f"{day}.csv").write_text(
            f"{','.join(ORDERS.raw_columns)}\n{lines}"
        )
        orders = CleanOrders(spark, str(tmp_path), output).run()
    assert rows_of(orders) == [
        (1, 7, False, datetime(2026, 5, 1), False, "PLACED", None),
        (2, None, True, None, False, None, "A,B"),
    ]


def test_streams_unprefixed_csv_and_quarantines_malformed_records(
    spark, tmp_path, output
):
    (tmp_path / "orders.csv").write_text(
        f'{",".join(ORDERS.raw_columns)}\n1,7,"1-5-2026\n",PLACED,N\n2,7\n2,7\n'
    )
    job = CleanOrders(spark, str(tmp_path), f"{output}/orders")
    assert rows_of(job.run()) == [
        (1, 7, False, datetime(2026, 5, 1), False, "PLACED", "N")
    ]
    assert rows_of(job.malformed.read().drop("file")) == [("2,7", "field_count", 2)]

    (tmp_path / "products.csv").write_text(
        "product_id,product_name,category,subcategory,cost_price\n1,,,,\n"
    )
    header = "item_id,order_id,product_id,quantity,unit_price,discount_percent"
    (tmp_path / "order_items.csv").write_text(f"{header}\n1,1,1,1,1,0\nx2,1,1,1,1,0\n")
    job = CleanOrderItems(spark, str(tmp_path), f"{output}/lines")
    assert rows_of(job.run().filter("row_count > 0")) == [("kept", 1)]
    assert rows_of(job.malformed.read().select("reason")) == [("bad_id",)]


def test_run_raises_when_source_is_missing(spark, tmp_path, output):
    with pytest.raises(FileNotFoundError, match="raw_orders"):
        CleanOrders(spark, str(tmp_path), output).run()


def test_running_job_ingests_new_files(spark, tmp_path, output):
    job = CustomerSegments(spark, str(tmp_path), output)
    original_conf = spark.conf.getAll
    query = job.start(every="100 milliseconds")
    try:
        assert [active.id for active in spark.streams.active] == [query.id]
        assert spark.conf.getAll == original_conf
        for order_id, order_date in enumerate([NOON, datetime(2025, 2, 3)]):
            add_file(tmp_path, "dw_orders", [(order_id, 7, order_date, None, None)])
            time.sleep(0.2)
            query.processAllAvailable()
        assert "rocksdb" in query.lastProgress.json
    finally:
        query.stop()
    assert rows_of(job.result()) == [(7, 2, "Occasional", "2025-02", NOON.date())]


@pytest.mark.parametrize(
    ("combine", "expected"),
    [
        (sum_by_key(["key"]), [(0, 106), (1, 4), (9, 100)]),
        (newest("key"), [(0, 4), (1, 3), (9, 100)]),
    ],
)
def test_compaction_and_batch_replay_preserve_results(spark, output, combine, expected):
    schema = "key int, value bigint"
    table = KeyedTable(
        spark, output, {"key": "int", "value": "bigint"}, combine, compact_every=2
    )
    for batch_id in (0, 0, 1, 1, 2, 3, 3, 4):
        table.start_from(create_small_dataframe(spark, [(0, 100), (9, 100)], schema))
        table.update(
            create_small_dataframe(spark, [(batch_id % 2, batch_id)], schema), batch_id
        )
    assert rows_of(table.read()) == expected
    assert not any("batch=3" in path for path in table.read().inputFiles())
