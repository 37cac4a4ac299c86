"""Operators for time series with one row per day or month, whose length is bounded regardless of data volume."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import coalesce, lead


def calendar_window(period_col: str, per: Sequence[str] = ()) -> WindowSpec:
    """Return a window ordered by ``period_col`` and optionally partitioned by the ``per`` columns."""
    return Window.partitionBy(*per).orderBy(period_col)


def fill_gaps(
    series: DataFrame,
    period_col: str,
    per: Sequence[str] = (),
    until: Column | None = None,
) -> DataFrame:
    """Add a zero-filled row for every missing day or month number after the first row of each series.

    A series ends at its last row, or at ``until`` if given. ``until`` must not precede the last row.
    """
    value_cols = [
        column for column in series.columns if column not in (period_col, *per)
    ]
    gap_end = lead(period_col).over(calendar_window(period_col, per)) - 1
    return (
        series.withColumn("_last", gap_end)
        .withColumn("_last", coalesce("_last", period_col if until is None else until))
        .selectExpr(
            "*", f"posexplode(sequence({period_col}, _last)) AS (_offset, _period)"
        )
        .selectExpr(
            *per,
            f"_period AS {period_col}",
            *(f"if(_offset = 0, {name}, 0) AS {name}" for name in value_cols),
        )
    )
