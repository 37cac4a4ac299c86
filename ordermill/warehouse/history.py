"""History tables: SCD Type 2 customer versions and order status intervals."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from ordermill.functions import dates, statuses
from ordermill.operators import windows
from ordermill.operators.id_sets import IdSet
from ordermill.operators.joins import fits_broadcast
from ordermill.operators.materialize import materialize
from ordermill.sources.snapshots import SnapshotStore
from ordermill.sources.tables import read_parquet, write_parquet

TRACKED_COLUMNS = ("customer_name", "email", "customer_type")

VERSION_COLUMNS = {
    "customer_id": "bigint",
    "version_no": "int",
    **dict.fromkeys(TRACKED_COLUMNS, "string"),
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "is_current": "boolean",
}


def create_initial_versions(customers: DataFrame) -> DataFrame:
    """Initialize the history with every customer at version 1 and a null (unknown) ``valid_from``."""
    null_ts = lit(None).cast("timestamp_ntz")
    defaults = {
        "version_no": lit(1),
        "valid_from": null_ts,
        "valid_to": null_ts,
        "is_current": lit(True),
    }
    return customers.withColumns(defaults).select(*VERSION_COLUMNS)


def apply_customer_changes(
    history: DataFrame,
    incoming: DataFrame,
    effective_at: datetime,
    id_set: IdSet | None = None,
) -> DataFrame:
    """Insert a version for each new or changed customer and expire the previous one. Incoming IDs must be unique.

    ``id_set`` is an optional precomputed set of the incoming IDs.
    """
    tracked = struct(*TRACKED_COLUMNS)
    id_set = id_set or IdSet.of(incoming, "customer_id")
    latest = history.filter("is_current")
    unaffected = history.filter("NOT is_current")
    if id_set.is_bitmap or fits_broadcast(id_set.ids):
        latest, unaffected = id_set.inside(latest), unaffected.unionByName(
            id_set.outside(latest)
        )
    current = latest.select(
        "customer_id", "version_no", "valid_from", tracked.alias("old")
    )
    versions = (
        current.join(
            incoming.select("customer_id", tracked.alias("new")), "customer_id", "full"
        )
        .withColumn(
            "changed_at",
            when(
                expr("new IS NOT NULL AND NOT new <=> old"),
                dates.timestamp_ntz_literal(effective_at),
            ),
        )
        .selectExpr(
            "customer_id",
            """stack(2, version_no, old, valid_from, changed_at,
                        coalesce(version_no, 0) + 1, if(changed_at IS NULL, NULL, new), changed_at, NULL)
               AS (version_no, tracked, valid_from, valid_to)""",
        )
        .filter("tracked IS NOT NULL")
        .select("customer_id", "version_no", "tracked.*", "valid_from", "valid_to")
        .withColumn("is_current", isnull("valid_to"))
    )
    return versions.unionByName(unaffected)


def update_customer_versions(
    incoming: DataFrame, folder: str, seed: DataFrame, effective_at: datetime
) -> DataFrame:
    """Apply validated customers to the history in ``folder`` and return it. The first run starts from ``seed``."""
    spark = incoming.sparkSession
    snapshots = SnapshotStore(spark, folder)
    current = snapshots.current()
    history = (
        read_parquet(spark, f"{current.path}/versions", VERSION_COLUMNS)
        if current
        else create_initial_versions(seed)
    )
    with snapshots.publish(effective_at.isoformat()) as snapshot_path:
        return write_parquet(
            apply_customer_changes(history, incoming, effective_at),
            f"{snapshot_path}/versions",
        )


def order_status_history(status_events: DataFrame) -> DataFrame:
    """Build contiguous, non-overlapping status intervals for each order, numbered by ``step_no``.

    Events are ordered by change time, with ties broken by lifecycle stage. Consecutive events with the same status
    form one interval. A faulty producer can flood a single order with events, so windows are sliced to handle skew.
    """
    keys = ["order_id"]
    sort_cols = ["changed_at", "stage"]
    valid_events = status_events.filter(statuses.is_valid_status_event())
    changes = valid_events.selectExpr(
        *keys, "changed_at", f"{statuses.STAGE_SQL} AS stage"
    )
    transitions = (
        windows.with_window(
            materialize(changes.distinct()),
            keys,
            sort_cols,
            previous=windows.lag("stage"),
        )
        .filter("NOT stage <=> previous")
        .drop("previous")
    )
    intervals = windows.with_window(
        materialize(transitions),
        keys,
        sort_cols,
        step_no=windows.row_number(),
        valid_to=windows.lead("changed_at"),
    )
    return intervals.select(
        "order_id",
        col("step_no").cast("int"),
        statuses.status_from_stage("stage").alias("status"),
        col("changed_at").alias("valid_from"),
        "valid_to",
    )
