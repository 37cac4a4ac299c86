"""Path conventions, readers and writers for the shop's tables."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import cache
from threading import Lock
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, count_if, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.schema import (
    CUSTOMERS,
    ORDER_FILE_LINE_COLUMNS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STATUS_NOTICE_COLUMNS,
    Table,
    to_ddl,
)
from ordermill.session import new_temp_path
from ordermill.sources import csv, export_files, files

STATUS_FEED = "order_status_feed"
ORDER_FILE_LINES = "order_csv_lines"

log = logging.getLogger(__name__)


class Tables:
    """The four tables of one layer. Each is loaded lazily, so a job requires only the tables it reads."""

    def __init__(self, spark: SparkSession, open_table: Callable[[Table], DataFrame]):
        self.spark = spark
        self._open_table = cache(open_table)
        self._opening: dict[Table, Lock] = {}

    @classmethod
    def of(cls, **dfs: DataFrame) -> Self:
        """Create an instance from existing DataFrames, keyed by table name."""
        return cls(next(iter(dfs.values())).sparkSession, lambda table: dfs[table.name])

    def __getitem__(self, table: Table) -> DataFrame:
        with self._opening.setdefault(table, Lock()):
            return self._open_table(table)

    @property
    def customers(self) -> DataFrame:
        return self[CUSTOMERS]

    @property
    def products(self) -> DataFrame:
        return self[PRODUCTS]

    @property
    def orders(self) -> DataFrame:
        return self[ORDERS]

    @property
    def order_items(self) -> DataFrame:
        return self[ORDER_ITEMS]


def read_parquet(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    return spark.read.schema(to_ddl(columns)).parquet(path)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attach_observation(
    df: DataFrame, aggregates: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Attach an Observation that computes aggregates during the write, avoiding a second pass over the data."""
    observation = Observation()
    return (
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        observation,
    )


def write_with_metrics(
    df: DataFrame, path: str, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`write_parquet`, but also return aggregate metrics computed over all rows in the same pass."""
    observed_df, observation = attach_observation(df, aggregates)
    return write_parquet(observed_df, path), observation.get


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as a job log. Uses Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def export_path(
    spark: SparkSession, folder: str, table: Table, *, only_csv: bool = False
) -> str:
    """Where an export holds a table: ``raw_orders.parquet``, else ``raw_orders.csv`` or ``orders.csv``."""
    names = (f"raw_{table.name}.parquet", f"raw_{table.name}.csv", f"{table.name}.csv")
    paths = [
        f"{folder}/{name}" for name in names if name.endswith(".csv") or not only_csv
    ]
    return next((path for path in paths if files.exists(spark, path)), paths[0])


def warehouse_path(folder: str, table: Table) -> str:
    return f"{folder}/dw_{table.name}.parquet"


def read_export(spark: SparkSession, folder: str, output: str | None = None) -> Tables:
    """Read an export's raw tables from Parquet or from CSV with headers.

    CSV is parsed once by :func:`ingest_csv` and staged in ``received``, under ``output`` or a new shared temp folder.
    """

    def open_table(table: Table) -> DataFrame:
        path = export_path(spark, folder, table)
        if path.endswith(".csv"):
            return ingest_csv(
                spark,
                path,
                table,
                f"{output or new_temp_path(spark, 'export')}/received",
            )[0]
        return read_parquet(spark, path, table.raw_columns)

    return Tables(spark, open_table)


def ingest_csv(
    spark: SparkSession,
    path: str,
    table: Table,
    output: str,
    *,
    null_texts: tuple[str, ...] = ("",),
    one_line_records: bool = False,
) -> tuple[DataFrame, dict[str, int]]:
    """Write well-formed CSV records to a raw table, and quarantine the rest in ``malformed`` with a warning.

    Both outputs are overwritten. Returns the table and the record counts for ``accepted`` and each rejection reason.
    """
    reader = spark.read.options(
        **csv.build_read_options(
            csv.detect_line_separator(spark, path), one_line_records=one_line_records
        )
    )
    records = export_files.read_records(reader, path, table, null_texts)
    outcome = coalesce(f"{export_files.MALFORMED_COL}.reason", lit("accepted"))
    observed_df, observation = attach_observation(
        records,
        {
            name: count_if(outcome == name)
            for name in ("accepted", *export_files.MALFORMED_REASONS)
        },
    )
    accepted_df = write_parquet(
        export_files.drop_malformed(observed_df), f"{output}/raw_{table.name}.parquet"
    )

    malformed_count = sum(map(observation.get.get, export_files.MALFORMED_REASONS))
    quarantine_path = f"{output}/malformed/{table.name}"
    write_parquet(
        export_files.malformed(records).where(lit(malformed_count > 0)), quarantine_path
    )
    if malformed_count:
        log.warning(
            "%d malformed records of %s were set aside in %s.",
            malformed_count,
            path,
            quarantine_path,
        )
    return accepted_df, observation.get


def read_cleaned(spark: SparkSession, folder: str) -> Tables:
    """Read the cleaned tables from a folder."""
    return Tables(
        spark,
        lambda table: read_parquet(
            spark, f"{folder}/{table.name}", table.cleaned_columns
        ),
    )


def read_status_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feed of order status change events."""
    return read_parquet(spark, f"{folder}/{STATUS_FEED}.parquet", STATUS_NOTICE_COLUMNS)


def read_order_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the unparsed text lines of incoming order files."""
    return read_parquet(
        spark, f"{folder}/{ORDER_FILE_LINES}.parquet", ORDER_FILE_LINE_COLUMNS
    )
