"""Helpers for writing small test datasets and comparing results with reference SQL."""

import os
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from ordermill.schema import (
    ORDER_FILE_LINE_COLUMNS,
    SCRIPT_COLUMNS,
    STATUS_NOTICE_COLUMNS,
    TABLES,
)

COLUMNS = {
    **{f"raw_{table.name}": table.raw_columns for table in TABLES},
    **{f"dw_{table.name}": table.columns for table in TABLES},
    "order_status_feed": STATUS_NOTICE_COLUMNS,
    "order_csv_lines": ORDER_FILE_LINE_COLUMNS,
    "sql_scripts": SCRIPT_COLUMNS,
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {name}.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def add_file(folder: Path | str, table_name: str, rows: Iterable[Sequence]) -> None:
    """Append a Parquet file to a table atomically, so a running stream never reads a partial file."""
    schema = pa.schema(
        {
            name: _ARROW_TYPES[data_type]
            for name, data_type in COLUMNS[table_name].items()
        }
    )
    table_path = Path(folder, f"{table_name}.parquet")
    table_path.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), table_path / "_arriving")
    (table_path / "_arriving").rename(
        table_path / f"part-{len(list(table_path.iterdir()))}.parquet"
    )


def write_shop(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every shop table to the folder and return its path. Omitted tables are written empty."""
    assert set(tables) <= set(COLUMNS)
    for table_name in COLUMNS:
        add_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def run_sql(folder: Path | str, query: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in a folder."""
    with duckdb.connect() as conn:
        for table_name in COLUMNS:
            path = Path(folder, f"{table_name}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return conn.sql(query).to_arrow_table()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as comparable, hashable tuples, sorted deterministically with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(
        *(
            [_normalize_value(value) for value in column.to_pylist()]
            for column in table.columns
        ),
        strict=True,
    )
    return sorted(rows, key=_sort_key)


def assert_same_rows(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, including duplicate counts but ignoring row order."""
    columns = [
        data.columns if isinstance(data, DataFrame) else data.column_names
        for data in (result, expected)
    ]
    assert columns[0] == columns[1]
    actual_rows = Counter(rows_of(result))
    expected_rows = Counter(rows_of(expected))
    assert (
        list(actual_rows - expected_rows)[:5],
        list(expected_rows - actual_rows)[:5],
    ) == ([], []), "unexpected rows, and missing rows"


def collect_counts(result: DataFrame) -> Mapping[tuple, int]:
    """Return the counts in the last column, keyed by a tuple of the other columns."""
    return {row[:-1]: row[-1] for row in rows_of(result)}


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the Spark stages run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        sid
        for job_id in tracker.getJobIdsForGroup(job_group)
        for sid in tracker.getJobInfo(job_id).stageIds
    }
    stages += map(
        sc._jsc.sc().statusStore().lastStageAttempt,
        filter(tracker.getStageInfo, stage_ids),
    )
    assert stages


def count_shuffled_rows(stages: Iterable) -> int:
    return sum(stage.shuffleWriteRecords() for stage in stages)


def count_input_rows(stages: Iterable) -> int:
    return sum(stage.inputRecords() for stage in stages)


def _sort_key(values: tuple) -> list:
    return [
        (v is not None, isinstance(v, str), _sort_key(v) if isinstance(v, tuple) else v)
        for v in values
    ]


def _normalize_value(value: object) -> object:
    if isinstance(value, list):
        return tuple(value)
    return "NaN" if value != value else value
