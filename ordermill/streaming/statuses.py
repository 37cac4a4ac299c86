"""Streaming jobs for the order status feed, whose events may be late, duplicated or out of order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, greatest, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions import statuses
from ordermill.operators.joins import join_dimension, prune_dimension
from ordermill.schema import ORDERS, STATUS_NOTICE_COLUMNS, to_ddl
from ordermill.sources.snapshots import SnapshotStore
from ordermill.sources.tables import (
    STATUS_FEED,
    attach_observation,
    read_parquet,
    create_small_dataframe,
    write_parquet,
)
from ordermill.streaming.novelty import first_seen_in_batch, with_batch_time
from ordermill.streaming.runtime import StreamJob
from ordermill.streaming.tables import AppendTable, KeyedTable, newest, sum_by_key
from ordermill.warehouse.tables import read_warehouse

LATE_AFTER_HOURS = 24
SHIP_WITHIN_HOURS = 72

ALERT_COLUMNS = {
    "order_id": "bigint",
    "placed_at": "timestamp_ntz",
    "resolved_at": "timestamp_ntz",
}


class OrderStatus(StreamJob):
    """Maintains a copy of ``orders`` with each order's latest status by event time, regardless of arrival order.

    Events that are invalid or reference an unknown order are written to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, source: str, output: str):
        super().__init__(spark, source, output)
        self._newest_change = newest(
            "order_id", by=f"struct(changed_at, {statuses.STAGE_SQL})"
        )
        columns = {**ORDERS.columns, "changed_at": "timestamp_ntz"}
        self.orders = KeyedTable(
            spark, f"{output}/orders", columns, self._newest_change
        )
        self.quarantine = AppendTable(
            spark, f"{output}/quarantine", {**STATUS_NOTICE_COLUMNS, "reason": "string"}
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        initial_orders = read_warehouse(self.spark, self.source).orders
        self.orders.start_from(
            initial_orders.withColumn("changed_at", lit(None).cast("timestamp_ntz"))
        )
        return super().start(every)

    def changes(self) -> DataFrame:
        return self.arrivals(STATUS_FEED, STATUS_NOTICE_COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        orders = prune_dimension(
            read_warehouse(batch_df.sparkSession, self.source).orders,
            batch_df,
            "order_id",
        )
        joined_df = join_dimension(
            batch_df,
            orders.drop("status").withColumn("is_known", lit(True)),
            "order_id",
            "left",
        )
        reason = when(~statuses.is_valid_status_event(), "unusable_notice").when(
            isnull("is_known"), "unknown_order"
        )
        events = write_parquet(
            joined_df.withColumn("reason", reason), f"{self.output}/staging"
        )

        self.quarantine.add(events.filter("reason IS NOT NULL"), batch_id)
        self.orders.update(
            self._newest_change(events.filter("reason IS NULL")), batch_id
        )

    def result(self) -> DataFrame:
        return self.orders.read().select("order_id", "status", "changed_at")


class HourlyStatusCounts(StreamJob):
    """Counts status changes per hour, reporting those first received more than a day after they occurred as late.

    A change is counted when first seen. A late change is reclassified if an on-time event for it is processed later.
    """

    def __init__(self, spark: SparkSession, source: str, output: str):
        super().__init__(spark, source, output)
        keys = {"hour_start": "timestamp_ntz", "status": "string"}
        columns = {**keys, "on_time_changes": "bigint", "late_changes": "bigint"}
        self.counts = KeyedTable(
            spark, f"{output}/hourly_status_counts", columns, sum_by_key(list(keys))
        )

    def changes(self) -> DataFrame:
        is_on_time = f"received_at <= changed_at + INTERVAL {LATE_AFTER_HOURS} HOURS"
        return (
            with_batch_time(self.arrivals(STATUS_FEED, STATUS_NOTICE_COLUMNS))
            .filter(statuses.is_valid_status_event())
            .groupBy("order_id", "status", "changed_at")
            .agg(
                first_seen_in_batch().alias("is_new"),
                first_seen_in_batch(is_on_time).alias("is_newly_timely"),
            )
            .filter("is_new OR is_newly_timely")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        hour_start = "timestampadd(HOUR, hour(changed_at), CAST(CAST(changed_at AS date) AS timestamp_ntz))"
        count_deltas = batch_df.groupBy(
            expr(f"{hour_start} AS hour_start"), "status"
        ).agg(
            expr("count_if(is_newly_timely) AS on_time_changes"),
            expr("count_if(is_new) - count_if(is_newly_timely) AS late_changes"),
        )
        self.counts.update(count_deltas, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class UnshippedOrders(StreamJob):
    """Maintains alerts for orders that stayed PLACED for more than three days. A late event can retract an alert.

    Deadlines are compared with the feed's latest ``received_at``. Orders resolved on time are filtered out of the
    ``watched`` table, so each batch checks only the few remaining orders for a missed deadline.
    """

    def __init__(self, spark: SparkSession, source: str, output: str):
        super().__init__(spark, source, output)
        self.watched = KeyedTable(
            spark, f"{output}/watched", ALERT_COLUMNS, _get_unresolved_or_late_orders
        )
        self._alerts = SnapshotStore(spark, f"{output}/alerts")

    def changes(self) -> DataFrame:
        def min_event_time(condition: str) -> Column:
            return F.min(
                when(
                    statuses.is_valid_status_event() & expr(condition),
                    col("changed_at"),
                )
            )

        return (
            self.arrivals(STATUS_FEED, STATUS_NOTICE_COLUMNS)
            .groupBy("order_id")
            .agg(
                min_event_time("status = 'PLACED'").alias("placed_at"),
                min_event_time("status <> 'PLACED'").alias("resolved_at"),
                expr("max(received_at) AS heard_at"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        previous = self._alerts.current()
        max_received_at = greatest(
            F.max("heard_at"), _parse_timestamp(previous.note if previous else "")
        )
        orders, observation = attach_observation(
            batch_df, {"clock": concat_ws("", max_received_at.cast("string"))}
        )
        self.watched.update(orders.filter("placed_at IS NOT NULL"), batch_id)

        as_of = observation.get["clock"]
        with self._alerts.publish(as_of) as snapshot_path:
            write_parquet(
                self.watched.read().filter(
                    _shipping_deadline() < _parse_timestamp(as_of)
                ),
                f"{snapshot_path}/rows",
            )

    def result(self) -> DataFrame:
        snapshot = self._alerts.current()
        if snapshot is None:
            return create_small_dataframe(self.spark, [], to_ddl(ALERT_COLUMNS))
        return read_parquet(self.spark, f"{snapshot.path}/rows", ALERT_COLUMNS)


def _shipping_deadline() -> Column:
    return expr(f"placed_at + INTERVAL {SHIP_WITHIN_HOURS} HOURS")


def _get_unresolved_or_late_orders(changes: DataFrame) -> DataFrame:
    return newest("order_id")(changes).filter(
        isnull("resolved_at") | (col("resolved_at") > _shipping_deadline())
    )


def _parse_timestamp(text: str) -> Column:
    """Parse a string as a timestamp. An empty string yields null."""
    return lit(text).try_cast("timestamp_ntz")
