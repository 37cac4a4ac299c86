"""Select the rows at exact positions in a sort order without a full sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, row_number

from ordermill.operators.slicing import (
    SORT_KEY_COL,
    SLICE_COL,
    deserialize_keys,
    serialize_key,
    slice_rows,
    sort_key,
)


def select_rows_at_positions(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    positions: Sequence[str],
) -> DataFrame:
    """Return the rows at the given 1-based positions within each group.

    ``positions`` are SQL expressions over ``group_size``. The result includes that column and ``place_index``, the
    index of the matching entry in ``positions``. Positions beyond a group's size produce no row.

    Rows are counted per slice, and only slices containing a requested position are shuffled and sorted. Up to one
    lookup row per group and position is broadcast, so the grouping must be low-cardinality (e.g. calendar months).
    """
    slices = slice_rows(df, partition_by, order_by)
    window = Window.partitionBy(*partition_by)
    target_slices_df = (
        slices.rows.groupBy(*partition_by, SLICE_COL)
        .agg(count("*").alias("size"))
        .withColumns(
            {
                "group_size": F.sum("size").over(window),
                "through": F.sum("size").over(window.orderBy(SLICE_COL)),
            }
        )
        .selectExpr(
            *partition_by,
            SLICE_COL,
            "group_size",
            f"transform(array({', '.join(positions)}), place -> place - (through - size)) AS _places",
            "size AS _size",
        )
        .filter("exists(_places, place -> place BETWEEN 1 AND _size)")
    )
    return (
        slices.join_per_slice(target_slices_df, "inner")
        .withColumn(
            "_row",
            row_number().over(
                Window.partitionBy(*partition_by, SLICE_COL).orderBy(SORT_KEY_COL)
            ),
        )
        .filter("array_contains(_places, _row)")
        .selectExpr("*", "posexplode(_places) AS (place_index, _place)")
        .filter("_place = _row")
        .select(*df.columns, "group_size", "place_index")
    )


def ntile(df: DataFrame, order_by: Sequence[str], num_tiles: int) -> Column:
    """Return a column that computes SQL ``ntile`` over an entire materialized table. ``order_by`` must have no ties.

    Only the first row of each tile is looked up. Every row is then compared with those boundaries without a shuffle.
    """
    start_positions = [
        f"{n} * (group_size div {num_tiles}) + least({n}, group_size % {num_tiles}) + 1"
        for n in range(1, num_tiles)
    ]
    if not start_positions:
        return lit(1)
    key = sort_key(order_by)
    boundary_rows = (
        select_rows_at_positions(df, [], order_by, start_positions)
        .select(serialize_key(key))
        .collect()
    )
    boundary_keys = deserialize_keys(
        [key_json for (key_json,) in boundary_rows], df.select(key).schema[0].dataType
    )
    return sum(
        (
            (boundary_keys[tile] <= key).cast("int")
            for tile in range(len(boundary_rows))
        ),
        lit(1),
    )
