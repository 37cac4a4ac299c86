"""Range-partition rows by sort key into slices that each fit in one task.

A Spark window sends each group to a single task, or all rows if it has no ``partitionBy``. This module samples a
few rows as range boundaries and assigns each row to a slice by binary search. Slices preserve the sort order, so
they can be processed independently and combined using per-slice aggregates. The sample only affects how the work is
distributed; results are always exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    from_json,
    get,
    lit,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from ordermill.session import get_shuffle_partitions

BOUNDARIES_PER_PARTITION = 32
MAX_BOUNDARIES = 32768

SORT_KEY_COL = "_key"
SLICE_COL = "_slice"

_FULL_PRECISION = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def descending(numeric_expr: str) -> list[str]:
    """Return sort terms that order a number descending, nulls last. Plain terms sort ascending, nulls first."""
    return [f"{numeric_expr} IS NULL", f"-{numeric_expr}"]


def sort_key(terms: Sequence[str]) -> Column:
    """Combine SQL sort terms into a single struct column with the same ordering."""
    return expr(
        f"struct({', '.join(f'{term} AS term{index}' for index, term in enumerate(terms))})"
    )


def serialize_key(key: Column) -> Column:
    """Serialize a sort key to JSON that :func:`deserialize_keys` restores losslessly, regardless of field types."""
    return to_json(key, _FULL_PRECISION)


def deserialize_keys(serialized_keys: Sequence[str], key_type: DataType) -> Column:
    """Deserialize a small list of collected sort keys into a constant array column."""
    return from_json(
        lit(f"[{','.join(serialized_keys)}]"), ArrayType(key_type), _FULL_PRECISION
    )


@dataclass(frozen=True)
class Slices:
    """Rows with ``SORT_KEY_COL`` and ``SLICE_COL`` added.

    Even slices hold the rows between two boundaries. Odd slices hold the rows equal to a boundary, which isolates a
    skewed key in its own slice. ``is_split`` is true for every group that spans more than one slice.
    """

    rows: DataFrame
    group: tuple[str, ...]
    is_split: Column

    def join_per_slice(self, lookup_df: DataFrame, how: str) -> DataFrame:
        """Broadcast-join a lookup with at most one row per group and slice. The caller must bound its group count."""
        join_keys = [*self.group, SLICE_COL]
        aliases = {key: f"_noted{key}" for key in join_keys}
        condition = reduce(
            and_, (expr(f"{key} <=> {alias}") for key, alias in aliases.items())
        )
        return self.rows.join(
            broadcast(lookup_df.withColumnsRenamed(aliases)), condition, how
        ).drop(*aliases.values())


def slice_rows(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> Slices:
    """Assign rows to slices by group and sort order. ``df`` is scanned several times, so it should be materialized."""
    keyed_df = df.withColumn(SORT_KEY_COL, sort_key([*partition_by, *order_by]))
    group_hash_sql = f"xxhash64({', '.join(partition_by)})" if partition_by else "0"

    sample_size = min(
        BOUNDARIES_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
        MAX_BOUNDARIES,
    )
    sample_df = keyed_df.sample(min(1.0, sample_size / max(df.count(), 1)), seed=0)
    boundary_rows = (
        sample_df.orderBy(SORT_KEY_COL)
        .limit(MAX_BOUNDARIES)
        .select(serialize_key(col(SORT_KEY_COL)), expr(group_hash_sql))
        .collect()
    )

    boundaries = list(dict.fromkeys(key_json for key_json, _ in boundary_rows))
    group_hashes = ", ".join(
        sorted({str(group_hash) for _, group_hash in boundary_rows})
    )
    is_split = expr(
        f"{group_hash_sql} IN ({group_hashes})" if boundary_rows else "false"
    )
    return Slices(_with_slice(keyed_df, boundaries), tuple(partition_by), is_split)


def _with_slice(keyed_df: DataFrame, boundaries: Sequence[str]) -> DataFrame:
    """Add the slice ID: twice the number of boundaries below the key, plus one if the key equals the next boundary.

    The binary search computes that count one bit at a time. Using one projection per bit keeps it within Spark's
    code generation, which is five times as fast as a loop in a higher-order function.
    """
    key = col(SORT_KEY_COL)
    index = col(SLICE_COL)
    key_type = keyed_df.schema[SORT_KEY_COL].dataType
    sliced_df = keyed_df.withColumn(SLICE_COL, lit(0))
    for step in (2**bit for bit in reversed(range(len(boundaries).bit_length()))):
        midpoint = get(
            deserialize_keys(boundaries[step - 1 :: 2 * step], key_type), index
        )
        sliced_df = sliced_df.withColumn(
            SLICE_COL, 2 * index + when(midpoint < key, 1).otherwise(0)
        )
    return sliced_df.withColumn(
        SLICE_COL,
        2 * index
        + get(deserialize_keys(boundaries, key_type), index)
        .eqNullSafe(key)
        .cast("int"),
    )
