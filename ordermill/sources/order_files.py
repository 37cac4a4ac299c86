"""Strict line-by-line parsing of incoming order files.

Spark's CSV reader tolerates malformed quotes and cannot report a bad record's position. Here, malformed lines are
quarantined with their file name and line number. Values remain raw strings; type casting happens during cleaning.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    contains,
    expr,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    startswith,
    substring,
    when,
)

from ordermill.functions.text import NULL_MARKERS
from ordermill.operators.materialize import materialize
from ordermill.operators.windows import row_number, with_window
from ordermill.schema import ORDER_FILE_LINE_COLUMNS, ORDERS
from ordermill.session import map_in_parallel
from ordermill.sources.tables import write_parquet

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or commas. Possessive quantifiers
# prevent backtracking, so matching time is linear in the line length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = (
    rf'\A("?)([0-9]++)\1(?:,{_FIELD_PATTERN}){{{len(ORDERS.raw_columns) - 1}}}\z'
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as lines with ``file_name`` and ``line_no``. Large files are split across tasks."""
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place_in_block",
        "value AS line",
    )
    numbered_df = with_window(
        materialize(lines_df),
        ["file_name"],
        ["block", "place_in_block"],
        line_no=row_number(),
    )
    return numbered_df.select(*ORDER_FILE_LINE_COLUMNS)


def parse_order_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each well-formed line into a raw order with its ``file_name``. Lines are not deduplicated."""
    fields = when(
        contains("record", lit('"')),
        regexp_extract_all("record", lit(rf"(?:\A|,)({_FIELD_PATTERN})"), 1),
    ).otherwise(split("record", ","))
    valid_df = (
        _extract_records(lines_df)
        .filter("order_id IS NOT NULL")
        .withColumn("fields", fields)
    )
    values = [
        _parse_field(get("fields", index)).alias(name)
        for index, name in enumerate(ORDERS.raw_columns)
        if index
    ]
    return valid_df.select("file_name", "order_id", *values)


def get_malformed_order_lines(lines_df: DataFrame) -> DataFrame:
    """Return the raw lines with an invalid ID, quoting or field count, including repeated headers."""
    return (
        _extract_records(lines_df)
        .filter("order_id IS NULL")
        .select(*ORDER_FILE_LINE_COLUMNS)
    )


def ingest_order_lines(lines_df: DataFrame, folder: str) -> DataFrame:
    """Write the parsed orders and ``malformed_lines`` to ``folder``, and return the stored orders.

    The folder can then be read as an export. A rerun overwrites both tables.
    """
    outputs = {
        "raw_orders.parquet": parse_order_lines(lines_df),
        "malformed_lines": get_malformed_order_lines(lines_df),
    }
    orders_df, _ = map_in_parallel(
        lines_df.sparkSession,
        lambda name: write_parquet(outputs[name], f"{folder}/{name}"),
        outputs,
    )
    return orders_df


def _extract_records(lines_df: DataFrame) -> DataFrame:
    """Drop header and empty lines, and extract ``order_id``, which is null if and only if the line is malformed."""
    record = expr(r"if(endswith(line, '\r'), left(line, length(line) - 1), line)")
    return (
        lines_df.withColumn("record", record)
        .filter("line_no <> 1 AND record <> ''")
        .withColumn(
            "order_id", regexp_extract("record", _RECORD_PATTERN, 2).try_cast("bigint")
        )
    )


def _parse_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    value = when(startswith(field, lit('"')), unquoted).otherwise(field)
    return when(~value.isin(*NULL_MARKERS), value)
