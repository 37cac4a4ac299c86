"""Parquet sink tables with exactly-once semantics for streaming writes.

Each micro-batch is written to a partition named after its batch ID, so a replay overwrites its own output.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from ordermill.operators.counting import union_all
from ordermill.schema import to_ddl
from ordermill.sources import files
from ordermill.sources.snapshots import SnapshotStore
from ordermill.sources.tables import read_parquet, create_small_dataframe

BATCH_COLUMN = "batch"
COMPACTION_INTERVAL = 20

CombineFn = Callable[[DataFrame], DataFrame]


class AppendTable:
    """An append-only table. Any reader can open its folder as Parquet partitioned by ``batch``."""

    def __init__(self, spark: SparkSession, folder: str, columns: Mapping[str, str]):
        self._spark = spark
        self._folder = folder
        self._columns = columns

    def add(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self._columns).write.parquet(self._path(batch_id), mode="overwrite")

    def read(self) -> DataFrame:
        if not files.exists(self._spark, self._folder):
            return create_small_dataframe(self._spark, [], to_ddl(self._columns))
        return read_parquet(self._spark, self._folder, self._columns).select(
            *self._columns
        )

    def read_from(self, batch_id: int) -> DataFrame:
        """Read rows from ``batch_id`` onward, including the ``batch`` column, without listing earlier partitions."""
        schema = to_ddl({**self._columns, BATCH_COLUMN: "bigint"})
        paths = list(
            takewhile(
                lambda path: files.exists(self._spark, path),
                map(self._path, count(batch_id)),
            )
        )
        if not paths:
            return create_small_dataframe(self._spark, [], schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._folder)
            .parquet(*paths)
        )

    def _path(self, batch_id: int) -> str:
        return f"{self._folder}/{BATCH_COLUMN}={batch_id}"


class KeyedTable:
    """A merge-on-read table with one row per key. Update cost scales with the changed rows, not the table size.

    Each batch only appends to ``changes``; ``combine`` reduces them to one row per key at read time. Periodic
    compaction stores that result, limiting how many changes readers must merge. Compacted changes remain as a
    changelog for other consumers. This class never reads them again, so a retention policy may expire them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Mapping[str, str],
        combine: CombineFn,
        compact_every: int = COMPACTION_INTERVAL,
    ):
        self.changes = AppendTable(spark, f"{folder}/changes", columns)
        self._spark = spark
        self._columns = columns
        self._combine = combine
        self._compact_every = compact_every
        self._compacted = SnapshotStore(spark, f"{folder}/compacted")

    def start_from(self, df: DataFrame) -> None:
        """Initialize a new table with the given rows. Does nothing if a snapshot already exists."""
        if self._compacted.current() is None:
            self._compact(df, next_batch=0)

    def update(self, df: DataFrame, batch_id: int) -> None:
        self.changes.add(df, batch_id)
        if (batch_id + 1) % self._compact_every == 0:
            self._compact(self.read(), next_batch=batch_id + 1)

    def read(self) -> DataFrame:
        snapshot = self._compacted.current()
        dfs = [self.changes.read_from(int(snapshot.note) if snapshot else 0)]
        if snapshot:
            snapshot_df = read_parquet(
                self._spark, f"{snapshot.path}/rows", self._columns
            )
            dfs.append(snapshot_df.withColumn(BATCH_COLUMN, lit(-1)))
        typed_cols = (
            col(name).cast(data_type) for name, data_type in self._columns.items()
        )
        return self._combine(union_all(dfs)).select(*typed_cols)

    def _compact(self, df: DataFrame, next_batch: int) -> None:
        with self._compacted.publish(str(next_batch)) as snapshot_path:
            df.select(*self._columns).write.parquet(
                f"{snapshot_path}/rows", mode="overwrite"
            )


def newest(key: str, by: str = BATCH_COLUMN) -> CombineFn:
    """Return a combiner that keeps the latest row per key, ordered by the SQL expression ``by`` (default: batch ID)."""

    def combine(df: DataFrame) -> DataFrame:
        value_cols_sql = ", ".join(
            column for column in df.columns if column not in (key, BATCH_COLUMN)
        )
        return (
            df.groupBy(key)
            .agg(expr(f"max_by(struct({value_cols_sql}), {by}) AS newest"))
            .select(key, "newest.*")
        )

    return combine


def sum_by_key(keys: Sequence[str]) -> CombineFn:
    """Return a combiner that groups by ``keys`` and sums every other column except ``batch``."""

    def combine(df: DataFrame) -> DataFrame:
        measure_cols = [
            column for column in df.columns if column not in (*keys, BATCH_COLUMN)
        ]
        return df.groupBy(*keys).agg(
            *(F.sum(column).alias(column) for column in measure_cols)
        )

    return combine
