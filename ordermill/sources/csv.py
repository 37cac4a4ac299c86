"""Lossless CSV reading and writing.

Spark's defaults trim whitespace, escape with backslashes and split records at every line break. These functions follow
RFC 4180 instead: UTF-8, a header, and quotes doubled inside quoted fields.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, to_csv
from pyspark.sql.types import StructType

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Accept Python's non-finite float strings in addition to Java's NaN and Infinity.
_NON_FINITE_OPTIONS = {"nanValue": "nan", "positiveInf": "inf", "negativeInf": "-inf"}

# Fail on a mismatched header or malformed record. Column pruning must be off to detect a wrong field count.
_STRICT_READ_OPTIONS = {
    "enforceSchema": False,
    "mode": "FAILFAST",
    "columnPruning": False,
}

# The reader always maps one string to null. Using Unicode noncharacters, which never occur in the data, preserves "".
_NULL_SENTINEL = "\ufdd0\ufdef"


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a folder of CSV files with the given save mode. Nulls become empty fields and empty strings ``""``."""
    df.write.mode(mode).options(**_DIALECT, lineSep="\n").csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    *,
    keep_empty_text: bool = False
) -> DataFrame:
    """Read files written by :func:`write_csv`. Empty strings become null unless ``keep_empty_text`` is set."""
    null_value = _NULL_SENTINEL if keep_empty_text else ""
    return (
        spark.read.schema(schema)
        .options(**build_read_options("\n"))
        .csv(path, nullValue=null_value)
    )


def build_read_options(
    line_separator: str | None, *, one_line_records: bool = False
) -> dict:
    """Build CSV reader options for the given line separator. If it is None, Spark detects it per file.

    Quoted values may contain line breaks, which limits parallelism to one task per file. Set ``one_line_records``
    if there are no multiline records, so that large files can be split across tasks.
    """
    options = {
        **_DIALECT,
        **_NON_FINITE_OPTIONS,
        **_STRICT_READ_OPTIONS,
        "multiLine": not one_line_records,
    }
    return (
        options
        if one_line_records or not line_separator
        else {**options, "lineSep": line_separator}
    )


def detect_line_separator(spark: SparkSession, path: str) -> str | None:
    """Return the line separator of the header, if any. Spark's auto-detection would rewrite line breaks in values."""
    header = spark.read.text(path, lineSep="\n").first()
    return header and ("\r\n" if header.value.endswith("\r") else "\n")


def to_csv_record(*columns: Column | str) -> Column:
    """Serialize columns as a single CSV record."""
    return to_csv(
        struct(*columns), {name: str(value) for name, value in _DIALECT.items()}
    )
