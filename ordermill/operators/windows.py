"""Exact window functions over groups of any size, or an entire table, without sending a whole group to one task.

Each function runs as a regular window within a slice (see :mod:`ordermill.operators.slicing`) and is then
adjusted by a *carry*: the contribution of the group's other slices, such as the row count of the preceding ones.
Only groups that contain a boundary span multiple slices, so there are at most three carry rows per boundary.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    max_by,
    min_by,
    when,
    zeroifnull,
)

from ordermill.operators.slicing import SORT_KEY_COL, SLICE_COL, slice_rows


@dataclass(frozen=True)
class WindowFunction:
    """A window function evaluated in three phases.

    ``summary`` aggregates a slice, ``carry`` combines summaries across slices, and ``value`` computes a row's result.
    """

    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    value: Callable[[Column, WindowSpec], Column]
    same_for_ties: bool = False


def with_window(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    **functions: WindowFunction,
) -> DataFrame:
    """Add one column per window function. ``df`` is scanned several times, so it should be materialized.

    Except for :func:`rank` and :func:`dense_rank`, ``order_by`` must have no ties within a group.
    """
    slices = slice_rows(df, partition_by, order_by)

    cross_slice_window = Window.partitionBy(*partition_by).orderBy(SLICE_COL)
    carry_df = (
        slices.rows.filter(slices.is_split)
        .groupBy(*partition_by, SLICE_COL)
        .agg(*(function.summary.alias(name) for name, function in functions.items()))
        .select(
            *partition_by,
            SLICE_COL,
            *(
                function.carry(col(name), cross_slice_window).alias(f"_carry_{name}")
                for name, function in functions.items()
            ),
        )
    )

    partition_keys = [*partition_by, SLICE_COL]
    if all(function.same_for_ties for function in functions.values()):
        # Salt the odd slices: their rows all tie, so the result is the same however they are partitioned.
        partition_keys.append(when(expr(f"{SLICE_COL} & 1 = 1"), F.hash(*df.columns)))
    slice_window = Window.partitionBy(*partition_keys).orderBy(
        *(f"{SORT_KEY_COL}.term{len(partition_by) + n}" for n in range(len(order_by)))
    )
    return slices.join_per_slice(carry_df, "left").select(
        *df.columns,
        *(
            function.value(col(f"_carry_{name}"), slice_window).alias(name)
            for name, function in functions.items()
        ),
    )


def row_number() -> WindowFunction:
    """Number the rows of each group sequentially, starting at 1."""
    return _make_cumulative_function(F.count("*"), F.row_number().over)


def rank() -> WindowFunction:
    """Rank rows with gaps: one plus the number of rows that sort strictly earlier."""
    return _make_cumulative_function(F.count("*"), F.rank().over, same_for_ties=True)


def dense_rank() -> WindowFunction:
    """Rank rows without gaps: one plus the number of distinct keys that sort strictly earlier."""
    return _make_cumulative_function(
        count_distinct(SORT_KEY_COL), F.dense_rank().over, same_for_ties=True
    )


def running_sum(column: str, data_type: str) -> WindowFunction:
    """Sum a non-null column over the current row and all preceding rows, computed as ``data_type``."""

    def sum_over(values: Column, window: WindowSpec, frame_end: int) -> Column:
        return (
            F.sum(values)
            .over(window.rowsBetween(Window.unboundedPreceding, frame_end))
            .cast(data_type)
        )

    return WindowFunction(
        summary=F.sum(column),
        carry=lambda summary, cross_slice_window: sum_over(
            summary, cross_slice_window, -1
        ),
        value=lambda carry, slice_window: (
            zeroifnull(carry) + sum_over(col(column), slice_window, 0)
        ).cast(data_type),
    )


def group_sum(column: str) -> WindowFunction:
    """Sum a non-null column over the entire group."""

    def sum_over(values: Column, window: WindowSpec) -> Column:
        return F.sum(values).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    return WindowFunction(
        summary=F.sum(column),
        carry=sum_over,
        value=lambda carry, slice_window: coalesce(
            carry, sum_over(col(column), slice_window)
        ),
    )


def lag(column: str) -> WindowFunction:
    """Get the previous row's value of a non-null column, or null for a group's first row."""
    return _make_offset_function(column, max_by, F.lag)


def lead(column: str) -> WindowFunction:
    """Get the next row's value of a non-null column, or null for a group's last row."""
    return _make_offset_function(column, min_by, F.lead)


def _make_cumulative_function(
    summary: Column,
    rank_fn: Callable[[WindowSpec], Column],
    same_for_ties: bool = False,
) -> WindowFunction:
    return WindowFunction(
        summary=summary,
        carry=lambda count, cross_slice_window: F.sum(count).over(
            cross_slice_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        value=lambda carry, slice_window: zeroifnull(carry) + rank_fn(slice_window),
        same_for_ties=same_for_ties,
    )


def _make_offset_function(
    column: str, agg_fn: Callable[[str, str], Column], offset_fn: Callable[..., Column]
) -> WindowFunction:
    return WindowFunction(
        summary=agg_fn(column, SORT_KEY_COL),
        carry=lambda summary, cross_slice_window: offset_fn(summary).over(
            cross_slice_window
        ),
        value=lambda carry, slice_window: coalesce(
            offset_fn(column).over(slice_window), carry
        ),
    )
