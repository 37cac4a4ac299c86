"""Incremental upsert of a new export into the stored tables."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, xxhash64

from ordermill.operators.counting import union_all
from ordermill.operators.id_sets import IdSet
from ordermill.operators.merge import OUTCOMES, MergeIds, upsert
from ordermill.quality.cleaning import clean_export
from ordermill.quality.constraints import enforce_constraints
from ordermill.schema import DEFAULT_AS_OF, ORDERS, TABLES, Table
from ordermill.session import map_in_parallel, run_in_parallel
from ordermill.sources.snapshots import Snapshot, SnapshotStore
from ordermill.sources.tables import (
    Tables,
    attach_observation,
    read_cleaned,
    create_small_dataframe,
    warehouse_path,
    write_parquet,
)
from ordermill.warehouse.ranges import (
    RANGE_COLUMN,
    RangeLayout,
    settled_folder,
    write_ranges,
)
from ordermill.warehouse.tables import Warehouse, get_range_layout, read_warehouse

_COUNTS_SCHEMA = ", ".join(
    ["table_name string", *(f"{name} bigint" for name in (*OUTCOMES, "total_rows"))]
)


@dataclass(frozen=True)
class IncomingBatch:
    """Incoming rows for one table, with the precomputed ID metadata needed to merge them.

    ``touched`` holds the existing rows in the range partitions to be rewritten, and ``untouched`` holds the rest.
    """

    rows: DataFrame
    row_count: int
    ids: MergeIds
    ranges: RangeLayout
    touched: DataFrame
    untouched: DataFrame
    is_scattered: bool
    has_null_ids: bool


@dataclass(frozen=True)
class MergeResult:
    """A merge's output path, incoming batches, and row counts by outcome for the rewritten ranges."""

    path: str
    arrivals: Mapping[Table, IncomingBatch]
    outcomes: Mapping[Table, Mapping[str, int]]

    @property
    def ranges(self) -> dict[Table, RangeLayout]:
        return {table: batch.ranges for table, batch in self.arrivals.items()}

    def is_one_for_one(self, table: Table) -> bool:
        """Return whether all IDs were non-null and each incoming row replaced at most one existing row."""
        batch = self.arrivals[table]
        outcomes = self.outcomes[table]
        return (
            not batch.has_null_ids
            and sum(outcomes.values()) - outcomes["kept"] == batch.row_count
        )

    @cached_property
    def counts(self) -> list[tuple]:
        """One tuple per table: its name, the row count for each of ``OUTCOMES``, and the total row count.

        Untouched ranges are counted lazily here, so this property must be accessed before the next merge.
        """

        def count_outcomes(table: Table) -> tuple:
            rewritten = self.outcomes[table]
            counts = {
                **rewritten,
                "kept": rewritten["kept"] + self.arrivals[table].untouched.count(),
            }
            return (
                table.name,
                *(counts[name] for name in OUTCOMES),
                sum(counts.values()),
            )

        return [count_outcomes(table) for table in self.arrivals]


class MergeTarget:
    """A copy of tables, stored in a folder, that is updated by successive merges.

    Reads return ``seed`` until the first merge, and the latest merge result afterwards. The seed is never modified.
    """

    def __init__(self, folder: str, seed: Warehouse):
        self.spark = seed.spark
        self._folder = folder
        self._seed = seed
        self._snapshots = SnapshotStore(seed.spark, folder)

    def snapshot(self) -> Snapshot | None:
        return self._snapshots.current()

    def read(self) -> Warehouse:
        return (
            read_warehouse(self.spark, self._folder) if self.snapshot() else self._seed
        )

    def rows_named_by(self, table: Table, id_set: IdSet) -> DataFrame:
        """Return the existing rows whose IDs are in ``id_set``, pruning range partitions that cannot contain them."""
        ranges = get_range_layout(self.snapshot(), table)
        df = self.read()[table]
        if ranges:
            df = self._by_range(table, ranges).filter(
                col(RANGE_COLUMN).isin(*ranges.named_by(id_set.ids, table.key))
            )
        return id_set.inside(df).select(*table.columns)

    def prepare(
        self, table: Table, incoming: DataFrame, *, replaced: DataFrame | None = None
    ) -> IncomingBatch:
        """Precompute the ID and range metadata reused by every step of the next merge.

        ``replaced`` holds the existing rows that match the incoming IDs, if the caller has already looked them up.
        """
        key = table.key
        prev_ranges = get_range_layout(self.snapshot(), table)
        ranges = prev_ranges or RangeLayout.fitting(
            self.read()[table].select(key).union(incoming.select(key))
        )
        source_stats = ranges.named_by(incoming, key)
        ranges = replace(ranges, fresh=sorted(source_stats.keys() - {None}))

        existing = self._by_range(table, ranges)
        is_touched = col(RANGE_COLUMN).isin(*ranges.fresh)
        touched = existing.filter(is_touched).drop(RANGE_COLUMN)
        untouched = existing.filter(~is_touched)
        # The seed has no partitions to prune, so the same scan also determines whether any range is untouched.
        target_stats = ranges.named_by(touched if prev_ranges else existing, key)
        if not prev_ranges and target_stats.keys() <= set(ranges.fresh):
            touched = existing.drop(RANGE_COLUMN)
            untouched = existing.limit(0)
        range_stats = [
            *source_stats.values(),
            *(target_stats[idx] for idx in ranges.fresh if idx in target_stats),
        ]
        is_scattered = ranges.are_scattered(
            touched.union(incoming.select(*touched.columns)), range_stats
        )

        incoming_ids = IdSet.of(
            incoming, key, spans=[source_stats[idx].span for idx in ranges.fresh]
        )
        ids = MergeIds.of(touched if replaced is None else replaced, incoming_ids)
        row_count = sum(stats.rows for stats in source_stats.values())
        has_null_ids = None in source_stats or None in target_stats
        return IncomingBatch(
            incoming,
            row_count,
            ids,
            ranges,
            touched,
            untouched,
            is_scattered,
            has_null_ids,
        )

    def prepare_all(
        self, incoming: Mapping[Table, DataFrame | IncomingBatch]
    ) -> dict[Table, IncomingBatch]:
        """Run :meth:`prepare` in parallel for the tables that are not yet prepared."""
        pending = [
            table
            for table, data in incoming.items()
            if not isinstance(data, IncomingBatch)
        ]
        batches = map_in_parallel(
            self.spark, lambda table: self.prepare(table, incoming[table]), pending
        )
        return {**incoming, **dict(zip(pending, batches, strict=True))}

    @contextmanager
    def merging(
        self,
        incoming: Mapping[Table, DataFrame | IncomingBatch],
        note: str = "merge",
        *,
        compare: bool = True,
    ) -> Iterator[MergeResult]:
        """Upsert the incoming rows; nothing is deleted. Every merge must include the same tables.

        All tables, and anything the ``with`` block writes to the merge's path, are published atomically on exit.
        ``compare`` is passed to :func:`upsert` and affects only the reported outcomes, not the merged rows.
        """
        batches = self.prepare_all(incoming)
        layout = {table.name: asdict(batch.ranges) for table, batch in batches.items()}
        with self._snapshots.publish(note, layout) as path:
            outcomes = map_in_parallel(
                self.spark, lambda t: self._merge(t, batches[t], path, compare), batches
            )
            yield MergeResult(path, batches, dict(zip(batches, outcomes, strict=True)))
        for batch in batches.values():
            batch.ids.release()

    def _by_range(self, table: Table, ranges: RangeLayout) -> DataFrame:
        snapshot = self.snapshot()
        if stored_layout := get_range_layout(snapshot, table):
            return stored_layout.read(
                self.spark, self._folder, snapshot.path, table, table.columns
            )
        return self.read()[table].withColumn(RANGE_COLUMN, ranges.number(table.key))

    def _merge(
        self, table: Table, batch: IncomingBatch, path: str, compare: bool
    ) -> dict[str, int]:
        upsert_batch = partial(
            upsert, batch.touched, batch.rows, table.key, compare=compare, ids=batch.ids
        )
        repartition = partial(batch.ranges.gather, key=table.key)
        merged = (
            repartition(upsert_batch())
            if batch.is_scattered
            else upsert_batch(regroup=repartition)
        )
        merged, observation = attach_observation(
            merged.withColumn(RANGE_COLUMN, batch.ranges.number(table.key)),
            {name: expr(f"count_if(outcome = '{name}')") for name in OUTCOMES},
        )
        run_in_parallel(
            self.spark,
            lambda: write_ranges(merged, warehouse_path(path, table)),
            lambda: self._settle(table, batch.untouched),
        )
        return observation.get

    def _settle(self, table: Table, untouched: DataFrame) -> None:
        """Copy untouched ranges to the settled folder. Readers do not use these copies until the merge commits."""
        prev_ranges = get_range_layout(self.snapshot(), table)
        rows_to_copy = (
            untouched.filter(col(RANGE_COLUMN).isin(*prev_ranges.fresh))
            if prev_ranges
            else untouched.hint("rebalance", RANGE_COLUMN)
        )
        write_ranges(
            rows_to_copy,
            warehouse_path(settled_folder(self._folder), table),
            keep_others=prev_ranges is not None,
        )


def stage_export(
    export: Tables,
    staging_path: str,
    as_of: datetime = DEFAULT_AS_OF,
    tables: Sequence[Table] = TABLES,
) -> Warehouse:
    """Clean and stage an export, and return the rows that satisfy the warehouse constraints.

    Under ``staging_path``, cleaned tables go to ``cleaned``, valid rows to ``accepted`` and the rest to ``quarantine``.
    """
    clean_export(export, f"{staging_path}/cleaned", as_of, tables)
    cleaned = read_cleaned(export.spark, f"{staging_path}/cleaned")

    def stage_table(table: Table) -> tuple[str, DataFrame]:
        accepted = enforce_constraints(
            cleaned, table, f"{staging_path}/quarantine"
        ).drop(*table.flags)
        return table.name, write_parquet(
            accepted, f"{staging_path}/accepted/{table.name}"
        )

    return Warehouse.of(**dict(map_in_parallel(export.spark, stage_table, tables)))


def compute_fingerprint(incoming: Warehouse, tables: Sequence[Table] = TABLES) -> str:
    """Return a fingerprint of the staged rows that is independent of row order."""
    hashes = union_all(
        incoming[table].select(
            xxhash64(*table.columns, *map(isnull, table.columns)).alias("row_hash")
        )
        for table in tables
    )
    row_count, digest = hashes.selectExpr("count(*)", "bit_xor(row_hash)").first()
    return f"{row_count} rows with digest {digest}"


def merge_tables(incoming: Warehouse, folder: str, seed: Warehouse) -> DataFrame:
    """Merge all four tables into the target in ``folder`` and return each table's row counts by outcome."""
    with MergeTarget(folder, seed).merging(
        {table: incoming[table] for table in TABLES}
    ) as result:
        return create_small_dataframe(incoming.spark, result.counts, _COUNTS_SCHEMA)


def upsert_orders(incoming: DataFrame, folder: str, seed: DataFrame) -> DataFrame:
    """Upsert only the orders table and return all stored orders, each with its ``outcome`` for this merge."""
    target = MergeTarget(folder, Warehouse.of(orders=seed))
    with target.merging({ORDERS: incoming}) as result:
        columns = {**ORDERS.columns, "outcome": "string"}
        merged = result.ranges[ORDERS].read(
            target.spark, folder, result.path, ORDERS, columns
        )
        return merged.fillna({"outcome": "kept"}).drop(RANGE_COLUMN)
