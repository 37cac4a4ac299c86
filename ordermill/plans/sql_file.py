"""Run a user-supplied Spark SQL file against the warehouse.

Scripts can query the views ``customers``, ``products``, ``orders`` and ``order_items``. A statement ends at a
semicolon or at the next title, which is a comment such as ``-- 3. Revenue by region`` at the very start of a line.
Text between a dashed separator and the next title is skipped as a note, unless it has a title or a semicolon.

Spark is stricter than SQLite. It rejects a column that is neither grouped nor aggregated, even from a single-row
table: use ``max(column)``. Its ``/`` operator performs floating-point division on integers: use ``div`` instead.
"""

import re
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from importlib import resources
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, isnull

from ordermill.functions import dates, text
from ordermill.plans.outcomes import Outcome, Preview, run_step, build_preview, show
from ordermill.schema import DEFAULT_AS_OF, SCRIPT_COLUMNS, TABLES
from ordermill.session import create_child_session, map_in_parallel
from ordermill.sources import files
from ordermill.sources.tables import read_parquet, create_small_dataframe
from ordermill.warehouse.tables import read_warehouse

_EPOCH_SECONDS_SQL = dates.seconds_between("TIMESTAMP_NTZ '1970-01-01'", "{time}")

# Supported strftime format codes and their Spark SQL equivalents.
_STRFTIME_EXPRESSIONS = {
    "%Y": "lpad(year({time}), 4, '0')",
    "%m": "lpad(month({time}), 2, '0')",
    "%d": "lpad(day({time}), 2, '0')",
    "%H": "lpad(hour({time}), 2, '0')",
    "%M": "lpad(minute({time}), 2, '0')",
    "%S": "lpad(second({time}), 2, '0')",
    "%j": "lpad(dayofyear({time}), 3, '0')",
    "%w": "string(dayofweek({time}) - 1)",
    "%s": f"string(floor({_EPOCH_SECONDS_SQL}))",
}

# Minimal tokenizer for finding statement boundaries. Semicolons inside quotes or comments are ignored.
_SQL_TOKEN_PATTERN = re.compile(
    r"""^--[ \t]*(?P<title>\d+\.[ \t][^\n]*)
      | ^(?P<rule>--[ \t]*-{3}[^\n]*)
      | (?P<end>;)
      | (?P<filler>--[^\n]* | /\*.*?\*/ | \s)
      | '(?:\\.|[^'\\])*' | "(?:\\.|[^"\\])*" | `[^`]*` | \w+ | .""",
    re.VERBOSE | re.MULTILINE | re.DOTALL,
)

_OUTCOME_SCHEMA = "statement_no int, title string, succeeded boolean, row_count bigint, preview string, error string"


class Statement(NamedTuple):
    title: str
    sql: str


def read_script(spark: SparkSession, path: str | None) -> str:
    """Read a SQL file from any file system, or the bundled checkup script if ``path`` is None."""
    if path is None:
        return (
            resources.files(__package__)
            .joinpath("shop_checkup.sql")
            .read_text(encoding="utf-8")
        )
    script = files.read_text(spark, path)
    if script is None:
        raise FileNotFoundError(path)
    return script


def split_statements(script: str) -> list[Statement]:
    """Split a script into statements, in order. Untitled statements get a numbered default title."""
    numbered_statements = enumerate(_iter_titled_statements(script), 1)
    return [
        Statement(title or f"Statement {statement_no}", sql)
        for statement_no, (title, sql) in numbered_statements
    ]


def create_sql_session(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> SparkSession:
    """Create an isolated session with the warehouse tables as temp views, so that scripts do not affect ``spark``.

    The views expose the data quality flags as 0 or 1. Flags that are not stored in the warehouse are derived.
    """
    session = create_child_session(spark, {"spark.sql.ansi.enabled": "true"})
    derived_flags = {
        "email_valid": text.is_email("email"),
        "customer_id_missing": isnull("customer_id"),
        "is_future_dated": dates.is_future_dated(as_of),
    }
    warehouse = read_warehouse(session, folder, with_flags=True)
    for table in TABLES:
        flag_columns = {
            flag: coalesce(flag, derived_flags[flag].cast("int"))
            for flag in table.flags
        }
        warehouse[table].withColumns(flag_columns).createTempView(table.name)
    for ddl in _build_date_function_ddl(as_of):
        session.sql(ddl)
    return session


def run_script(session: SparkSession, script: str) -> list[Outcome]:
    """Run the statements in order and log a preview of each. A failed statement does not stop the others."""
    outcomes = [
        run_step(title, partial(_preview_statement, session, sql))
        for title, sql in split_statements(script)
    ]
    show(outcomes)
    return outcomes


def build_outcome_table(spark: SparkSession, outcomes: list[Outcome]) -> DataFrame:
    """Return one row per statement, with its rendered preview or its error."""
    return create_small_dataframe(
        spark, list(_iter_outcome_rows(outcomes)), _OUTCOME_SCHEMA
    )


def run_stored_scripts(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run all scripts in the folder's ``sql_scripts`` table in parallel, each in an isolated session."""

    def run_stored_script(script: Row) -> list[tuple]:
        outcomes = run_script(create_sql_session(spark, folder, as_of), script.sql_text)
        return [
            (script.script_id, script.file_name, *row)
            for row in _iter_outcome_rows(outcomes)
        ]

    scripts_df = read_parquet(
        spark, f"{folder}/sql_scripts.parquet", SCRIPT_COLUMNS
    ).filter(r"sql_text RLIKE '\\S'")
    rows = [
        row
        for script_rows in map_in_parallel(
            spark, run_stored_script, scripts_df.toLocalIterator()
        )
        for row in script_rows
    ]
    return create_small_dataframe(
        spark, rows, f"script_id bigint, file_name string, {_OUTCOME_SCHEMA}"
    )


def _iter_outcome_rows(outcomes: list[Outcome]) -> Iterator[tuple]:
    for statement_no, outcome in enumerate(outcomes, 1):
        preview = outcome.preview and str(outcome.preview)
        yield statement_no, outcome.title, outcome.succeeded, outcome.row_count, preview, outcome.error


def _build_date_function_ddl(as_of: datetime) -> tuple[str, str]:
    """Build the DDL for ``julianday`` and ``strftime``, which most SQLite scripts use but Spark lacks.

    ``'now'`` resolves to the as-of time.
    """
    timestamp_sql = f"if(lower(moment) = 'now', TIMESTAMP_NTZ '{as_of}', try_cast(moment AS timestamp_ntz))"
    formatted_sql = unmatched_sql = "replace(pattern, '%%', chr(0))"
    for code, template in _STRFTIME_EXPRESSIONS.items():
        # With a literal pattern, constant folding removes the unused format codes.
        formatted_sql = f"replace({formatted_sql}, '{code}', if(contains(pattern, '{code}'), {template.format(time=timestamp_sql)}, ''))"
        unmatched_sql = f"replace({unmatched_sql}, '{code}', ' ')"
    error_sql = f"raise_error('strftime knows only {' '.join(_STRFTIME_EXPRESSIONS)} and %%, but got: ' || pattern)"
    return (
        f"""CREATE TEMPORARY FUNCTION julianday(moment string) RETURNS double
            RETURN 2440587.5D + {_EPOCH_SECONDS_SQL.format(time=timestamp_sql)} / 86400D""",
        f"""CREATE TEMPORARY FUNCTION strftime(pattern string, moment string) RETURNS string
            RETURN if(contains({unmatched_sql}, '%'), {error_sql}, replace({formatted_sql}, chr(0), '%'))""",
    )


def _iter_titled_statements(script: str) -> Iterator[tuple[str | None, str]]:
    title, start, is_note = None, None, False
    for token in _SQL_TOKEN_PATTERN.finditer(script):
        if token.lastgroup in ("title", "end"):
            if start is not None and not (is_note and token["title"]):
                yield title, script[start : token.start()].rstrip()
            title = token["title"] and token["title"].strip()
            start = None
            is_note = False
        elif start is None and token.lastgroup == "rule":
            is_note = title is None
        elif start is None and token.lastgroup != "filler":
            start = token.start()
    if start is not None:
        yield title, script[start:].rstrip()


def _preview_statement(session: SparkSession, sql: str) -> Preview:
    return build_preview(session.sql(sql))
