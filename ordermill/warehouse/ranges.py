"""Tables partitioned by id range, so that a merge reads and writes only the affected partitions.

Ranges rewritten by the latest merge are stored in its snapshot; all others are in the sibling ``settled`` folder.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id

from ordermill.operators.joins import fits_broadcast
from ordermill.schema import Table
from ordermill.sources.tables import read_parquet, warehouse_path

RANGE_COLUMN = "id_range"
ROWS_PER_RANGE = 5_000_000
MAX_INITIAL_RANGES = 1024
# Range numbers wrap around at this value, which caps the partition count regardless of future ids.
MAX_RANGES = 4096
# Rows are shuffled by range only if the output files would otherwise average fewer rows than this.
MIN_ROWS_PER_FILE = 50_000


class RangeStats(NamedTuple):
    """Statistics for one range: row count, file count if written without a shuffle, and min/max id."""

    rows: int
    files: int
    span: tuple[int, int]


@dataclass(frozen=True)
class RangeLayout:
    """A table's partition layout: the number of ids per range and the ranges stored in the current snapshot."""

    width: int
    fresh: Sequence[int] = ()

    @classmethod
    def fitting(cls, ids: DataFrame) -> Self:
        row_count, min_id, max_id = (
            ids.toDF("id").selectExpr("count(*)", "min(id)", "max(id)").first()
        )
        range_count = min(math.ceil(row_count / ROWS_PER_RANGE), MAX_INITIAL_RANGES)
        return cls(
            min(
                max(
                    ROWS_PER_RANGE,
                    (max_id - min_id) // range_count + 1 if row_count else 0,
                ),
                2**62,
            )
        )

    def number(self, key: str) -> Column:
        return expr(f"int(pmod({key} div {self.width}, {MAX_RANGES}))")

    def named_by(self, rows: DataFrame, key: str) -> dict[int | None, RangeStats]:
        """Return statistics for each range present in ``rows``. Rows with a null id are grouped under None."""
        file_stats = rows.groupBy(
            spark_partition_id(), self.number(key).alias(RANGE_COLUMN)
        ).agg(
            count("*").alias("size"),
            F.min(key).alias("lowest"),
            F.max(key).alias("highest"),
        )
        range_stats = (
            file_stats.groupBy(RANGE_COLUMN)
            .agg(F.sum("size"), count("*"), F.min("lowest"), F.max("highest"))
            .collect()
        )
        return {
            range_id: RangeStats(row_count, file_count, (min_id, max_id))
            for range_id, row_count, file_count, min_id, max_id in range_stats
        }

    @staticmethod
    def are_scattered(rows: DataFrame, range_stats: Sequence[RangeStats]) -> bool:
        """Return whether writing these stored rows without a shuffle would produce small files."""
        file_count = sum(stats.files for stats in range_stats)
        return fits_broadcast(rows) or sum(
            stats.rows for stats in range_stats
        ) < MIN_ROWS_PER_FILE * max(file_count, 1)

    def gather(self, rows: DataFrame, key: str) -> DataFrame:
        """Rebalance the rows by id range."""
        return (
            rows.withColumn(RANGE_COLUMN, self.number(key))
            .hint("rebalance", RANGE_COLUMN)
            .select(*rows.columns)
        )

    def read(
        self,
        spark: SparkSession,
        folder: str,
        snapshot: str,
        table: Table,
        columns: Mapping[str, str],
    ) -> DataFrame:
        """Read the full table, including ``RANGE_COLUMN`` so that filters on it can prune partitions."""
        settled_df, snapshot_df = (
            read_parquet(
                spark, warehouse_path(location, table), {**columns, RANGE_COLUMN: "int"}
            )
            for location in (settled_folder(folder), snapshot)
        )
        return settled_df.filter(~col(RANGE_COLUMN).isin(*self.fresh)).union(
            snapshot_df
        )


def settled_folder(folder: str) -> str:
    return f"{folder}/settled"


def write_ranges(rows: DataFrame, path: str, *, keep_others: bool = False) -> None:
    overwrite_mode = "dynamic" if keep_others else "static"
    writer = rows.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.partitionBy(RANGE_COLUMN).parquet(path, compression="zstd")
