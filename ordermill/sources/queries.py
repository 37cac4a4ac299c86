"""File ingestion and export jobs for a folder of tables. They write to ``output``, or to a new shared temp folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.text import NULL_MARKERS
from ordermill.schema import CUSTOMERS, DEFAULT_AS_OF, TABLES, Table
from ordermill.session import new_temp_path, map_in_parallel
from ordermill.sources import files
from ordermill.sources.handover import export_cleaned_table, export_cleaned_tables
from ordermill.sources.order_files import ingest_order_lines, read_lines
from ordermill.sources.tables import (
    export_path,
    ingest_csv,
    read_export,
    read_order_file_lines,
    create_small_dataframe,
)


def ingest_order_csv(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Parse incoming order files into raw orders, quarantining malformed lines."""
    input_path = f"{folder}/order_files"
    lines = (
        read_lines(spark, input_path)
        if files.exists(spark, input_path)
        else read_order_file_lines(spark, folder)
    )
    return ingest_order_lines(lines, output or new_temp_path(spark, "delivery"))


def ingest_export(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    one_line_records: bool = False,
) -> DataFrame:
    """Convert a CSV export to Parquet, quarantine malformed records, and return counts by table and outcome."""
    output = output or new_temp_path(spark, "export")
    options = {"null_texts": NULL_MARKERS, "one_line_records": one_line_records}

    def ingest_table(table: Table) -> list[tuple]:
        _, counts = ingest_csv(
            spark,
            export_path(spark, folder, table, only_csv=True),
            table,
            output,
            **options,
        )
        return [(table.name, *outcome_count) for outcome_count in counts.items()]

    rows = [
        row
        for table_rows in map_in_parallel(spark, ingest_table, TABLES)
        for row in table_rows
    ]
    return create_small_dataframe(
        spark, rows, "table_name string, outcome string, record_count bigint"
    )


def export_customers_csv(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Export the cleaned customers to CSV and return them as a downstream loader would read them."""
    return export_cleaned_table(
        read_export(spark, folder),
        CUSTOMERS,
        output or new_temp_path(spark, "handover"),
    )


def export_cleaned_csv(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Export all four cleaned tables to CSV and count the rows a downstream loader would read from each."""
    return export_cleaned_tables(
        read_export(spark, folder), output or new_temp_path(spark, "handover"), as_of
    )
