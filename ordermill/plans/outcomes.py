"""Per-step outcomes for jobs that continue after a step fails."""

import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, monotonically_increasing_id

from ordermill.operators.materialize import materialize, release
from ordermill.reports.rendering import render_table

PREVIEW_ROWS = 10

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Preview:
    columns: Sequence[str]
    first_rows: Sequence[Row]
    row_count: int

    def __str__(self) -> str:
        table = (
            f"{render_table(self.columns, self.first_rows)}\n" if self.columns else ""
        )
        return f"{table}{self.row_count:,} rows"


@dataclass(frozen=True)
class Outcome:
    title: str
    preview: Preview | None = None
    error: str | None = None

    @property
    def succeeded(self) -> bool:
        return self.error is None

    @property
    def row_count(self) -> int | None:
        return self.preview.row_count if self.preview else None

    def __str__(self) -> str:
        return f"## {self.title}\n{self.preview if self.succeeded else f'FAILED: {self.error}'}\n"


def build_preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> Preview:
    """Return the first rows and the row count. ``df`` is evaluated once and in full, so that any error surfaces."""
    if not df.columns:
        return Preview([], [], 0)
    # Parquet does not support duplicate column names or every Spark data type.
    renamed_df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    string_casts = {
        name: col(name).cast("string")
        for name, dtype in renamed_df.dtypes
        if re.search("void|interval", dtype)
    }
    materialized_df = materialize(
        renamed_df.withColumns({**string_casts, "place": monotonically_increasing_id()})
    )
    preview = Preview(
        df.columns,
        materialized_df.orderBy("place").drop("place").take(num_rows),
        materialized_df.count(),
    )
    release(materialized_df)
    return preview


def run_step(title: str, step: Callable[[], Preview]) -> Outcome:
    """Run a step, turning any error into a failed outcome."""
    try:
        return Outcome(title, preview=step())
    except Exception as error:
        log.debug("%s failed", title, exc_info=True)
        return Outcome(title, error=summarize_error(error))


def summarize_error(error: Exception) -> str:
    """Return the exception type and first message line, without the query plan or stack trace that Spark appends."""
    first_line = str(getattr(error, "java_exception", error)).strip().partition("\n")[0]
    return f"{type(error).__name__}: {first_line}"


def show(outcomes: Sequence[Outcome]) -> None:
    """Log previews at INFO level and failures at ERROR level."""
    for outcome in outcomes:
        log.log(logging.INFO if outcome.succeeded else logging.ERROR, "%s", outcome)
