"""Full load of the warehouse from cleaned tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordermill.operators.counting import union_all
from ordermill.quality.constraints import enforce_constraints
from ordermill.schema import TABLES, Table
from ordermill.session import map_in_parallel
from ordermill.sources.snapshots import SnapshotStore
from ordermill.sources.tables import Tables, read_cleaned, warehouse_path, write_parquet


def with_numeric_flags(rows: DataFrame, table: Table) -> DataFrame:
    """Cast the data quality flags of cleaned rows to 0 or 1."""
    return rows.withColumns({flag: col(flag).cast("int") for flag in table.flags})


def load_warehouse(cleaned: Tables, folder: str, quarantine: str) -> DataFrame:
    """Overwrite the warehouse in ``folder``, writing rows that violate a constraint to ``quarantine``.

    All four tables are published atomically, so an interrupted load leaves the previous warehouse intact.
    Returns each table's ``loaded_rows`` and ``refused_rows``, counted from the written output.
    """
    spark = cleaned.spark
    with SnapshotStore(spark, folder).publish("full load") as snapshot_path:

        def load_table(table: Table) -> DataFrame:
            accepted = with_numeric_flags(
                enforce_constraints(cleaned, table, quarantine), table
            )
            return write_parquet(accepted, warehouse_path(snapshot_path, table))

        loaded_dfs = map_in_parallel(spark, load_table, TABLES)

    rejected = read_cleaned(spark, quarantine)
    return union_all(
        df.selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS loaded_rows"
        ).withColumn("refused_rows", rejected[table].selectExpr("count(*)").scalar())
        for table, df in zip(TABLES, loaded_dfs, strict=True)
    )
