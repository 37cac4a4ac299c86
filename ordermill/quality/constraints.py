"""Audit and enforce warehouse constraints. Parquet does not enforce constraints, so they are checked at load time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from ordermill.functions import text
from ordermill.operators.counting import (
    ROW_COUNT_COL,
    sum_by_name,
    union_all,
    find_orphan_keys,
)
from ordermill.operators.joins import fits_broadcast, join_dimension
from ordermill.operators.materialize import materialize
from ordermill.schema import TABLES, Table
from ordermill.session import map_in_parallel
from ordermill.sources.tables import Tables, write_parquet


def audit_constraints(export: Tables) -> DataFrame:
    """Count the distinct raw rows that violate each constraint. A row counts toward every constraint it violates."""
    return union_all(
        map_in_parallel(export.spark, lambda table: _audit_table(export, table), TABLES)
    )


def with_constraint_violations(df: DataFrame, table: Table) -> DataFrame:
    """Add a ``broken_constraints`` column listing each row's violations to a materialized, cleaned table.

    All rows with a duplicate ID violate the primary key, since there is no way to tell which one is correct.
    Foreign keys are audited but not enforced, so rejecting a row never cascades to other rows.
    Reading the result twice costs only two scans: it is materialized if flagging the rows requires a shuffle.
    """
    duplicate_keys_df = materialize(
        df.groupBy(table.key).agg(count("*").alias("id_rows")).filter("id_rows > 1")
    )
    constraints = {
        f"primary_key:{table.key}": expr(f"id_rows > 1 OR {table.key} IS NULL"),
        **_build_row_constraints(table),
    }
    violations = concat_ws(
        ", ", *(when(condition, name) for name, condition in constraints.items())
    )
    joined_df = join_dimension(df, duplicate_keys_df, table.key, "left")
    validated_df = joined_df.select(
        *df.columns, nullif(violations, lit("")).alias("broken_constraints")
    )
    return (
        validated_df if fits_broadcast(duplicate_keys_df) else materialize(validated_df)
    )


def enforce_constraints(
    cleaned: Tables, table: Table, quarantine_dir: str
) -> DataFrame:
    """Return the rows of a cleaned table that satisfy its constraints, and write the rest to ``quarantine_dir``."""
    validated_df = with_constraint_violations(cleaned[table], table)
    write_parquet(
        validated_df.filter("broken_constraints IS NOT NULL"),
        f"{quarantine_dir}/{table.name}",
    )
    return validated_df.filter("broken_constraints IS NULL").drop("broken_constraints")


def _build_row_constraints(table: Table) -> dict[str, Column]:
    """Map each row-level constraint, named ``kind:column``, to a condition that is true when it is violated."""
    return {
        **{f"not_null:{column}": isnull(column) for column in table.not_null},
        **{
            f"allowed_values:{column}": ~col(column).isin(*values)
            for column, values in table.allowed_values.items()
        },
    }


def _audit_table(export: Tables, table: Table) -> DataFrame:
    row_constraints = _build_row_constraints(table)
    foreign_keys = [
        (
            text.to_integer(col(parent.key)).alias(parent.key)
            if parent.key in table.exported_as_text
            else parent.key
        )
        for parent in table.parents
    ]
    violation_flags = [
        condition.cast("int").alias(name) for name, condition in row_constraints.items()
    ]
    df = export[table].distinct().select(table.key, *foreign_keys, *violation_flags)
    if table.parents:
        df = materialize(df)

    key_counts_df = df.groupBy(table.key).agg(
        (count("*") - 1).alias(f"primary_key:{table.key}"),
        *(F.sum(name).alias(name) for name in row_constraints),
    )
    count_dfs = [
        sum_by_name(
            key_counts_df, {name: col(name) for name in key_counts_df.columns[1:]}
        )
    ]
    for parent in table.parents:
        orphans_df = find_orphan_keys(
            df.filter(isnotnull(parent.key)), export[parent], parent.key
        )
        count_dfs.append(
            sum_by_name(orphans_df, {f"foreign_key:{parent.key}": col(ROW_COUNT_COL)})
        )
    return union_all(count_dfs).selectExpr(
        f"'{table.name}' AS table_name",
        "substring_index(name, ':', -1) AS column_name",
        "substring_index(name, ':', 1) AS constraint_kind",
        "total AS violations",
    )
