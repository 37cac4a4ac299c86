"""Count rows by multiple conditions in few passes over the data."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

ROW_COUNT_COL = "copies"


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows, treating nulls as equal, and add each row's occurrence count as ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias(ROW_COUNT_COL))


def sum_by_name(df: DataFrame, expressions: Mapping[str, Column]) -> DataFrame:
    """Sum named expressions in a single pass. Return one (``name``, ``total``) row for each, including zero totals."""
    totals = df.agg(
        *(zeroifnull(F.sum(expr)).alias(name) for name, expr in expressions.items())
    )
    return totals.unpivot([], list(expressions), "name", "total")


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the child keys with no matching parent, including null, with their row counts in ``copies``.

    Both sides are deduplicated first, so a hot key contributes only one row to the join. An anti join would defeat
    this because Spark pushes it below the aggregation.
    """
    parent_keys = parent_df.select(key).distinct().withColumn("is_known", lit(True))
    child_key_counts = deduplicate_with_counts(child_df.select(key))
    return (
        child_key_counts.join(parent_keys, key, "left")
        .filter("is_known IS NULL")
        .drop("is_known")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
