"""Date parsing and calendar arithmetic.

Shop timestamps have no time zone. Strings are therefore validated by regex, put in ISO order and cast to
``timestamp_ntz``, which is unaffected by the session time zone, DST gaps or parser policy. Invalid dates become null.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    find_in_set,
    from_json,
    get,
    isnotnull,
    lit,
    lower,
    reverse,
    split,
    struct,
    to_json,
    translate,
    when,
)

MONTH_ABBREVIATIONS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"

_YEAR_PATTERN = r"(?!0000)\d{4}"


def now() -> datetime:
    """Return the current local time, truncated to seconds."""
    return datetime.now().replace(microsecond=0)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def is_future_dated(as_of: datetime) -> Column:
    """Check whether a parsed ``order_date`` is after ``as_of``. False for null."""
    return isnotnull("order_date") & (col("order_date") > timestamp_ntz_literal(as_of))


def from_standard_format(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, the expected export format."""
    return _parse_if_matches(
        text, rf"{_YEAR_PATTERN}-\d\d-\d\d \d\d:\d\d:\d\d", iso=text
    )


def parse_day_first(text: Column) -> Column:
    """Parse ``d-M-yyyy``."""
    return _parse_if_matches(
        text,
        rf"\d\d?-\d\d?-{_YEAR_PATTERN}",
        iso=array_join(reverse(split(text, "-")), "-"),
    )


def from_other_formats(text: Column) -> Column:
    """Parse the fallback formats used in cleaning: ``d-M-yyyy``, ``yyyy-MM-dd``, ``yyyy/MM/dd`` and ``MMM d yyyy``."""
    tokens = split(lower(text), " ")
    month = find_in_set(get(tokens, 0), lit(MONTH_ABBREVIATIONS)).cast("string")
    return coalesce(
        parse_day_first(text),
        _parse_if_matches(
            text, rf"{_YEAR_PATTERN}([-/])\d\d\1\d\d", iso=translate(text, "/", "-")
        ),
        _parse_if_matches(
            text,
            rf"[A-Za-z]{{3}} \d\d? {_YEAR_PATTERN}",
            iso=concat_ws("-", get(tokens, 2), month, get(tokens, 1)),
        ),
    )


def parse_with_pattern(text: Column, pattern: str) -> Column:
    """Parse with a Spark datetime pattern. Unlike ``try_to_timestamp``, the JSON parser involves no time zone."""
    document = to_json(struct(text.alias("time")))
    return from_json(document, "time timestamp_ntz", {"timestampNTZFormat": pattern})[
        "time"
    ]


def to_calendar_date(time: str) -> Column:
    """Cast a timestamp to a date."""
    return expr(f"CAST({time} AS date)")


def seconds_between(start: str, end: str) -> str:
    """Build SQL for the exact seconds between two timestamps. ``timestampdiff`` would use the session time zone."""
    return f"CAST(({end}) - ({start}) AS decimal(20,6))"


def month_number(time: str) -> Column:
    """Convert a timestamp or date to a month index, so that months can be subtracted and sorted as integers."""
    return expr(f"year({time}) * 12 + month({time}) - 1")


def month_label(number: str) -> Column:
    """Format a :func:`month_number` as ``yyyy-MM``."""
    return expr(
        f"date_format(make_date(CAST({number} div 12 AS int), {number} % 12 + 1, 15), 'yyyy-MM')"
    )


def year_month(time: str) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return expr(f"substring_index(CAST(CAST({time} AS date) AS string), '-', 2)")


def _parse_if_matches(text: Column, regex: str, iso: Column) -> Column:
    return when(text.rlike(rf"\A{regex}\z"), iso.try_cast("timestamp_ntz"))
