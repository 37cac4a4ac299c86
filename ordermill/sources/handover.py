"""Export cleaned tables as CSV for downstream tools. Quality flags are written as 0 or 1."""

from datetime import datetime

from pyspark.sql import DataFrame

from ordermill.operators.counting import union_all
from ordermill.quality.cleaning import clean_table
from ordermill.schema import DEFAULT_AS_OF, TABLES, Table, to_ddl
from ordermill.session import map_in_parallel
from ordermill.sources.csv import read_csv, write_csv
from ordermill.sources.tables import Tables
from ordermill.warehouse.loading import with_numeric_flags


def export_cleaned_table(
    export: Tables, table: Table, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write a cleaned table as CSV, overwriting any previous output, and return the data read back from the files."""
    path = f"{folder}/cleaned_{table.name}.csv"
    write_csv(with_numeric_flags(clean_table(export, table, as_of), table), path)
    return read_csv(export.spark, path, to_ddl(table.loaded_columns))


def export_cleaned_tables(
    export: Tables, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write all four cleaned tables and return each table's ``row_count`` for downstream reconciliation."""

    def export_and_count(table: Table) -> DataFrame:
        exported_df = export_cleaned_table(export, table, folder, as_of)
        return exported_df.selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS row_count"
        )

    return union_all(map_in_parallel(export.spark, export_and_count, TABLES))
