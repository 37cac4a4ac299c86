"""A stored table of monthly revenue that is adjusted for each export instead of being recomputed.

The months are kept in one snapshot with the merged orders and lines, and with the total of each order's lines. An
export changes those totals by its own lines and the ones that they replace; no other line is read. The orders whose
total or month changes are then taken out of their months as they were, and added as they become. Amounts are exact,
so that equals a full recomputation to the last digit.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, trunc

from ordermill.functions import dates, money
from ordermill.operators.counting import union_all
from ordermill.operators.id_sets import IdSet
from ordermill.operators.materialize import materialize, release
from ordermill.operators.merge import upsert
from ordermill.schema import ORDER_ITEMS, ORDERS, Table
from ordermill.session import run_in_parallel
from ordermill.sources import files
from ordermill.sources.tables import read_parquet, write_parquet
from ordermill.warehouse import facts
from ordermill.warehouse.merging import (
    IncomingBatch,
    MergeResult,
    MergeTarget,
    compute_fingerprint,
)
from ordermill.warehouse.tables import Warehouse

# Line counts distinguish a total with no remaining purchase lines, or no priced lines, from one that sums to zero.
_METRIC_COLUMNS = {
    "purchase_lines": "bigint",
    "priced_lines": "bigint",
    "revenue": money.MONEY_TYPE,
}

ORDER_TOTALS = Table("order_totals", {"order_id": "bigint", **_METRIC_COLUMNS})
TOTAL_COLUMNS = {"year_month": "string", **_METRIC_COLUMNS}
CHANGE_COLUMNS = {
    "year_month": "string",
    "revenue_before": "double",
    "revenue_after": "double",
    "revenue_change": "double",
}

REVENUE_TABLES = (ORDERS, ORDER_ITEMS)

# A marker file in each snapshot records whether order totals match the lines. Null or duplicate line IDs can cause drift.
_TOTALS_NOTE = "_ORDER_TOTALS"
_IN_STEP = "in step with the lines"


def create_revenue_merge_target(folder: str, seed: Warehouse) -> MergeTarget:
    """Create a merge target that includes order totals, for use with :func:`merging_with_revenue`."""

    def open_table(table: Table) -> DataFrame:
        if table is ORDER_TOTALS:
            return materialize(
                facts.order_totals(seed.order_items).select(*table.columns)
            )
        return seed[table]

    return MergeTarget(folder, Warehouse(seed.spark, open_table))


def read_with_totals(standing: MergeTarget) -> Warehouse:
    """Read the target tables, attaching stored order totals if in sync so analyses can skip aggregating the lines."""
    tables = standing.read()
    if not _totals_are_in_sync(standing):
        return tables
    return tables.with_order_totals(tables[ORDER_TOTALS].filter("purchase_lines > 0"))


@contextmanager
def merging_with_revenue(
    standing: MergeTarget, incoming: Warehouse, tables: Sequence[Table], note: str
) -> Iterator[MergeResult]:
    """Wrap :meth:`MergeTarget.merging` to also write the monthly ``totals`` and their ``changes``."""
    batches = standing.prepare_all({table: incoming[table] for table in tables})
    order_batch = batches[ORDERS]
    deltas = materialize(
        _compute_order_deltas(batches[ORDER_ITEMS]).unionByName(
            _get_new_or_redated_orders(order_batch)
        )
    )
    changed_ids = IdSet.of(deltas, ORDERS.key).stored()
    old_orders, old_totals = run_in_parallel(
        standing.spark,
        lambda: materialize(
            _get_order_months(standing.rows_named_by(ORDERS, changed_ids))
        ),
        lambda: materialize(standing.rows_named_by(ORDER_TOTALS, changed_ids)),
    )
    new_orders = upsert(
        old_orders,
        changed_ids.inside(_get_order_months(order_batch.rows)),
        ORDERS.key,
        compare=False,
        ids=order_batch.ids,
    )
    new_totals = materialize(_compute_net_totals("order_id", [old_totals, deltas]))

    before = _monthly_totals(standing)
    after = _compute_net_totals(
        "year_month",
        [before, _with_year_month(new_orders, new_totals)],
        [_with_year_month(old_orders, old_totals)],
    )
    batches[ORDER_TOTALS] = standing.prepare(
        ORDER_TOTALS, new_totals, replaced=old_totals
    )
    with standing.merging(batches, note, compare=False) as result:
        after = write_parquet(
            after.filter("purchase_lines > 0"), f"{result.path}/totals"
        )
        write_parquet(compare_totals(before, after), f"{result.path}/changes")
        yield result
        in_sync = _totals_are_in_sync(standing) and result.is_one_for_one(ORDER_ITEMS)
        files.write_text(
            standing.spark, f"{result.path}/{_TOTALS_NOTE}", _IN_STEP if in_sync else ""
        )
    release(deltas, old_orders, old_totals, new_totals, before)
    changed_ids.release()


def update_monthly_revenue(
    incoming: Warehouse, folder: str, seed: Warehouse
) -> DataFrame:
    """Merge staged orders and lines into the target in ``folder`` and return the revenue change per month.

    The target is initialized from ``seed``. Rerunning the latest batch is idempotent: its fingerprint matches the
    snapshot's, so the stored result is returned.
    """
    target = create_revenue_merge_target(folder, seed)
    fingerprint = compute_fingerprint(incoming, REVENUE_TABLES)
    snapshot = target.snapshot()
    if snapshot and snapshot.note == fingerprint:
        return read_parquet(seed.spark, f"{snapshot.path}/changes", CHANGE_COLUMNS)
    with merging_with_revenue(target, incoming, REVENUE_TABLES, fingerprint) as result:
        return read_parquet(seed.spark, f"{result.path}/changes", CHANGE_COLUMNS)


def compare_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare revenue for each month in either table, including the null month for undated orders."""
    joined = before.alias("old").join(
        after.alias("new"), expr("old.year_month <=> new.year_month"), "full"
    )
    return joined.select(
        coalesce("old.year_month", "new.year_month").alias("year_month"),
        money.round_for_report("old.revenue").alias("revenue_before"),
        money.round_for_report("new.revenue").alias("revenue_after"),
        money.round_for_report(
            "coalesce(new.revenue, 0) - coalesce(old.revenue, 0)"
        ).alias("revenue_change"),
    )


def _totals_are_in_sync(standing: MergeTarget) -> bool:
    snapshot = standing.snapshot()
    return (
        not snapshot
        or files.read_text(standing.spark, f"{snapshot.path}/{_TOTALS_NOTE}")
        == _IN_STEP
    )


def _monthly_totals(standing: MergeTarget) -> DataFrame:
    if snapshot := standing.snapshot():
        return read_parquet(standing.spark, f"{snapshot.path}/totals", TOTAL_COLUMNS)
    seed = standing.read()
    return materialize(
        _compute_net_totals(
            "year_month",
            [_with_year_month(_get_order_months(seed.orders), seed[ORDER_TOTALS])],
        )
    )


def _compute_order_deltas(line_batch: IncomingBatch) -> DataFrame:
    """Compute per-order metric deltas from the incoming lines. A line resent unchanged nets to zero."""
    replaced = line_batch.ids.named.inside(line_batch.touched).select(
        *ORDER_ITEMS.columns
    )
    additions = line_batch.rows.select(*replaced.columns, lit(1).alias("sign"))
    retractions = replaced.withColumns(
        {"unit_price": -col("unit_price"), "sign": lit(-1)}
    )
    return (
        facts.purchases(additions.unionByName(retractions))
        .groupBy("order_id")
        .agg(
            expr("sum(sign) AS purchase_lines"),
            expr("sum(if(is_priced, sign, 0)) AS priced_lines"),
            money.revenue_total(),
        )
        .filter(" OR ".join(f"{metric} <> 0" for metric in _METRIC_COLUMNS))
    )


def _get_new_or_redated_orders(order_batch: IncomingBatch) -> DataFrame:
    """Return zero-delta rows for orders that are new or have moved to a different month."""
    merged = upsert(
        _get_order_months(order_batch.touched),
        _get_order_months(order_batch.rows),
        ORDERS.key,
        ids=order_batch.ids,
    )
    changed_orders = merged.filter("outcome IN ('inserted', 'updated')")
    return changed_orders.select(
        "order_id", *(lit(0).alias(metric) for metric in _METRIC_COLUMNS)
    )


def _get_order_months(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id", trunc(dates.to_calendar_date("order_date"), "month").alias("month")
    )


def _with_year_month(order_months: DataFrame, totals: DataFrame) -> DataFrame:
    return totals.join(order_months, "order_id").withColumn(
        "year_month", dates.year_month("month")
    )


def _compute_net_totals(
    key: str, additions: Sequence[DataFrame], retractions: Sequence[DataFrame] = ()
) -> DataFrame:
    """Sum the metrics of ``additions`` minus those of ``retractions``, grouped by ``key``."""
    signed_dfs = [df.select(key, *_METRIC_COLUMNS) for df in additions]
    signed_dfs += [
        df.selectExpr(key, *(f"-{metric} AS {metric}" for metric in _METRIC_COLUMNS))
        for df in retractions
    ]
    return (
        union_all(signed_dfs)
        .groupBy(key)
        .agg(
            expr("sum(purchase_lines) AS purchase_lines"),
            expr("sum(priced_lines) AS priced_lines"),
            money.total("revenue").alias("revenue"),
        )
        .withColumn(
            "revenue", expr("if(priced_lines <> 0 OR revenue <> 0, revenue, NULL)")
        )
    )
