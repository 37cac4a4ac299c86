import csv
from pathlib import Path

import pytest

from ordermill.quality.cleaning import clean_table
from ordermill.quality.queries import validate_raw
from ordermill.schema import ORDER_ITEMS, ORDERS, TABLES, to_ddl
from ordermill.session import create_child_session
from ordermill.sources import files
from ordermill.sources.csv import read_csv, write_csv
from ordermill.sources.queries import (
    export_cleaned_csv,
    ingest_export,
    ingest_order_csv,
)
from ordermill.sources.snapshots import SnapshotStore
from ordermill.sources.tables import read_export, create_small_dataframe
from tests.awkward import NAMES, ORDER_FILE_LINES, generate_edge_case_shop
from tests.support import assert_same_rows, rows_of

TEXTS = [
    *NAMES,
    "\ufeffmark",
    "ends\r",
    "\n",
    "\r\n",
    "\\",
    '""',
    "\x00",
    "\\N",
    "x" * 100_000,
    None,
]


@pytest.mark.parametrize("parts", [1, 7])
def test_csv_round_trip_preserves_strings(spark, output, parts):
    df = create_small_dataframe(
        spark,
        [(text, n, text) for n, text in enumerate(TEXTS)],
        "first string, n int, last string",
    )
    write_csv(df.repartition(parts), output)
    assert_same_rows(read_csv(spark, output, df.schema, keep_empty_text=True), df)


def test_written_csv_is_readable_by_stdlib_parser(spark, output):
    write_csv(
        create_small_dataframe(
            spark, list(enumerate(NAMES)), "n int, name string"
        ).coalesce(1),
        output,
    )
    with next(Path(output).glob("*.csv")).open(
        newline="", encoding="utf-8"
    ) as csv_file:
        assert [row["name"] for row in csv.DictReader(csv_file)] == NAMES


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_export_matches_parquet_export(spark, shop, tmp_path, line_end):
    tables = generate_edge_case_shop()
    for table in TABLES:
        rows = [
            tuple(None if value == "" else value for value in row)
            for row in tables[f"raw_{table.name}"]
        ]
        tables[f"raw_{table.name}"] = rows
        with (tmp_path / f"{table.name}.csv").open(
            "w", newline="", encoding="utf-8"
        ) as csv_file:
            csv.writer(csv_file, lineterminator=line_end).writerows(
                [table.raw_columns, *rows]
            )

    parquet_dir = shop(**tables)
    for table in TABLES:
        assert_same_rows(
            read_export(spark, str(tmp_path))[table],
            read_export(spark, parquet_dir)[table],
        )
    assert_same_rows(
        validate_raw(spark, str(tmp_path)), validate_raw(spark, parquet_dir)
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_quoted_newlines_and_quarantines_malformed_records(
    spark, tmp_path, output, caplog, line_end
):
    valid = ['1,7,"2024-01-01\n",PLACED,"a\r\nb"', "5,NULL,,,"]
    invalid = {
        "2,7,,PLACED,N,extra": "field_count",
        "3,7": "field_count",
        'x4,7,,"a,b",N': "bad_id",
        ",7,,,": "bad_id",
    }
    (tmp_path / "orders.csv").write_bytes(
        line_end.join([",".join(ORDERS.raw_columns), *invalid, *valid, ""]).encode()
    )

    orders = read_export(spark, str(tmp_path), output).orders
    assert rows_of(orders) == [
        (1, "7", "2024-01-01\n", "PLACED", "a\r\nb"),
        (5, "NULL", None, None, None),
    ]
    malformed = spark.read.parquet(f"{output}/received/malformed/orders").collect()
    assert {
        row.text: row.reason for row in malformed if row.file.endswith("orders.csv")
    } == invalid
    assert "4 malformed records" in caplog.text


def test_unclosed_quote_does_not_silently_drop_records(spark, tmp_path, output):
    (tmp_path / "orders.csv").write_text(
        f'\ufeff{",".join(ORDERS.raw_columns)}\n1,,,,N\n2,,,,"N\n3,,,,N\n', "utf-8"
    )
    assert rows_of(
        read_export(spark, str(tmp_path), output).orders.select("order_id")
    ) == [(1,)]
    assert (
        spark.read.parquet(f"{output}/received/malformed/orders")
        .first()
        .text.startswith('2,,,,"N\n3,,,,N')
    )


@pytest.mark.parametrize("one_line_records", [False, True])
def test_ingest_counts_outcomes_and_is_idempotent(
    spark, tmp_path, output, one_line_records
):
    lines = [
        "1,NULL,2,NULL,inf,",
        "2,1,1,1,1,0,0",
        "3,1,1,1",
        "4.0,1,1,1,1,0",
        "5,one,1,1,1,0",
        "6,1,1,1,3f,0",
    ]
    for table in TABLES:
        records = [
            ",".join(table.raw_columns),
            *(lines if table is ORDER_ITEMS else []),
        ]
        (tmp_path / f"{table.name}.csv").write_text("\n".join(records))
    for _ in range(2):
        counts = ingest_export(
            spark, str(tmp_path), output=output, one_line_records=one_line_records
        )
    actual = rows_of(counts.filter("record_count > 0").drop("table_name"))
    assert actual == [
        ("accepted", 1),
        ("bad_id", 1),
        ("bad_number", 2),
        ("field_count", 2),
    ]
    assert rows_of(read_export(spark, output).order_items) == [
        (1, None, 2, None, float("inf"), None)
    ]
    assert rows_of(
        spark.read.parquet(f"{output}/malformed/order_items").select("text")
    ) == [(line,) for line in lines[1:]]


def test_cleaned_csv_export_preserves_all_values(spark, awkward, output):
    export_cleaned_csv(spark, awkward, output=output)
    for table in TABLES:
        path = f"{output}/cleaned_{table.name}.csv"
        exported_df = read_csv(
            spark, path, to_ddl(table.loaded_columns), keep_empty_text=True
        )
        assert_same_rows(exported_df, clean_table(read_export(spark, awkward), table))


def test_csv_with_swapped_columns_raises(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(
        "customer_id,order_id,order_date,status,region_code\n1,2,,,\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_export(spark, str(tmp_path)).orders.collect()


def test_every_input_line_is_valid_malformed_or_skipped(spark, awkward, output):
    ingest_order_csv(spark, awkward, output=output)
    orders = (
        ingest_order_csv(spark, awkward, output=output)
        .filter("file_name = 'a.csv'")
        .drop("file_name")
    )
    malformed = rows_of(
        spark.read.parquet(f"{output}/malformed_lines").filter("file_name = 'a.csv'")
    )

    skipped_count = 1 + sum(line in ("", "\r") for line in ORDER_FILE_LINES)
    assert orders.count() + len(malformed) + skipped_count == len(ORDER_FILE_LINES)
    assert all(line == ORDER_FILE_LINES[line_no - 1] for _, line_no, line in malformed)
    assert rows_of(orders.filter("order_id IN (2, 3, 4)")) == [
        (2, None, None, None, None),
        (3, " 7", "Jan 5, 2024", 'say "hi"', None),
        (4, None, '"', " NULL", "null"),
    ]
    assert read_export(spark, output).orders.count() == 2 * orders.count()


def test_line_numbers_are_preserved_across_input_splits(spark, shop, tmp_path, output):
    lines_by_file = {
        "May +1.csv": [line[:60] for line in ORDER_FILE_LINES] * 30,
        "june.csv": ORDER_FILE_LINES,
    }
    (tmp_path / "order_files").mkdir()
    for name, lines in lines_by_file.items():
        (tmp_path / "order_files" / name).write_bytes("\n".join(lines).encode())
    table_dir = shop(
        order_csv_lines=[
            (name, *line)
            for name in lines_by_file
            for line in enumerate(lines_by_file[name], 1)
        ]
    )

    small_split_session = create_child_session(
        spark, {"spark.sql.files.maxPartitionBytes": "4000"}
    )
    from_files_df = ingest_order_csv(
        small_split_session, str(tmp_path), output=f"{output}/files"
    )
    assert_same_rows(
        from_files_df, ingest_order_csv(spark, table_dir, output=f"{output}/table")
    )
    assert_same_rows(
        *(
            spark.read.parquet(f"{output}/{source}/malformed_lines")
            for source in ("files", "table")
        )
    )


def test_snapshot_publish_is_atomic(spark, output):
    snapshots = SnapshotStore(spark, output)
    assert snapshots.current() is None
    for version in range(5):
        with snapshots.publish() as path:
            files.write_text(spark, f"{path}/content", f"whole {version}")
        with pytest.raises(KeyboardInterrupt), snapshots.publish() as path:
            files.write_text(spark, f"{path}/content", "half")
            raise KeyboardInterrupt
        assert (
            files.read_text(spark, f"{snapshots.current().path}/content")
            == f"whole {version}"
        )


def test_create_temp_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.create_temp_folder(spark, str(tmp_path))
