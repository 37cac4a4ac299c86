"""Read access to the warehouse tables for analytics queries."""

from collections.abc import Callable
from datetime import datetime
from functools import wraps
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.dates import is_future_dated
from ordermill.operators.joins import join_dimension
from ordermill.operators.materialize import materialize
from ordermill.schema import ORDER_ITEMS, ORDERS, Table
from ordermill.sources.snapshots import Snapshot, SnapshotStore
from ordermill.sources.tables import Tables, read_parquet, warehouse_path
from ordermill.warehouse.ranges import RANGE_COLUMN, RangeLayout

Derivation = Callable[["Warehouse"], DataFrame]


class Warehouse(Tables):
    """The four typed base tables. Primary keys are unique and non-null; foreign keys may be orphaned."""

    # Whether derived tables are materialized, making them cheaper to query than the base tables.
    is_sharing = False
    order_totals: DataFrame | None = None

    def derive(self, build: Derivation) -> DataFrame:
        """Build a derived table lazily, so that Spark can prune the columns a query does not use."""
        return build(self)

    def rereadable(self, projection: DataFrame) -> DataFrame:
        """Materialize a projection of a derived table for reuse, unless that table is already materialized."""
        return materialize(projection)

    def without_future_orders(self, as_of: datetime) -> "Warehouse":
        """Return a warehouse that excludes orders dated after ``as_of`` and their line items."""
        is_future = is_future_dated(as_of)
        future_orders = materialize(
            self.orders.filter(is_future).selectExpr("order_id", "true AS is_future")
        )

        def load_table(table: Table) -> DataFrame:
            if table is ORDER_ITEMS:
                return (
                    join_dimension(self[table], future_orders, "order_id", "left")
                    .filter("is_future IS NULL")
                    .select(*table.columns)
                )
            return self[table].filter(~is_future) if table is ORDERS else self[table]

        return Warehouse(self.spark, load_table)

    def with_order_totals(self, totals: DataFrame) -> "Warehouse":
        """Return a warehouse with precomputed line counts and revenue for each order id that has a purchase."""
        warehouse = Warehouse(self.spark, self.__getitem__)
        warehouse.order_totals = totals
        return warehouse

    def sharing(self) -> "Warehouse":
        """Return a warehouse that computes each derived table only once, for jobs with multiple outputs."""
        return _SharingWarehouse(self)


class _SharingWarehouse(Warehouse):
    is_sharing = True

    def __init__(self, tables: Warehouse):
        super().__init__(tables.spark, tables.__getitem__)
        self.order_totals = tables.order_totals
        self._locks: dict[Derivation, Lock] = {}
        self._derived: dict[Derivation, DataFrame] = {}

    def derive(self, build: Derivation) -> DataFrame:
        with self._locks.setdefault(build, Lock()):
            if build not in self._derived:
                self._derived[build] = materialize(build(self))
            return self._derived[build]

    def rereadable(self, projection: DataFrame) -> DataFrame:
        return projection

    def sharing(self) -> Warehouse:
        return self


def shared(build: Derivation) -> Derivation:
    """Mark a derived table as shared by multiple queries; see :meth:`Warehouse.sharing`."""
    return wraps(build)(lambda warehouse: warehouse.derive(build))


def read_warehouse(
    spark: SparkSession, folder: str, *, with_flags: bool = False
) -> Warehouse:
    """Read the current snapshot in ``folder``, falling back to its top-level ``dw_<table>.parquet`` datasets.

    Only a full load stores the quality flags. Otherwise, ``with_flags`` returns them as nulls.
    """
    snapshot = SnapshotStore(spark, folder).current()
    location = snapshot.path if snapshot else folder

    def load_table(table: Table) -> DataFrame:
        columns = table.loaded_columns if with_flags else table.columns
        if layout := get_range_layout(snapshot, table):
            return layout.read(spark, folder, location, table, columns).drop(
                RANGE_COLUMN
            )
        return read_parquet(spark, warehouse_path(location, table), columns)

    return Warehouse(spark, load_table)


def get_range_layout(snapshot: Snapshot | None, table: Table) -> RangeLayout | None:
    """Return the range layout recorded by a merge, or None if the table is unpartitioned or missing."""
    return (
        RangeLayout(**snapshot.layout[table.name])
        if snapshot and table.name in snapshot.layout
        else None
    )
