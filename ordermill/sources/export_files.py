"""Read exported tables from CSV files without silently corrupting or dropping records."""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, struct, when
from pyspark.sql.streaming import DataStreamReader

from ordermill.functions import text
from ordermill.schema import Table, to_ddl
from ordermill.sources import csv

# In priority order: a malformed record is tagged with the first matching reason.
MALFORMED_REASONS = FIELD_COUNT, BAD_ID, BAD_NUMBER = (
    "field_count",
    "bad_id",
    "bad_number",
)

MALFORMED_COL = "malformed"
MALFORMED_COLUMNS = {"file": "string", "text": "string", "reason": "string"}

_CORRUPT_RECORD_COL = "unparsed"
_NON_FINITE_PATTERN = r"(?i)\A(?:nan|[+-]?inf(?:inity)?)\z"


def read_records(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    table: Table,
    null_markers: tuple[str, ...] = ("",),
) -> DataFrame:
    """Read all of a table's records into its raw schema, using a reader configured with :func:`csv.build_read_options`.

    ``MALFORMED_COL`` is null for valid records. It holds a struct of ``MALFORMED_COLUMNS`` for records with a wrong
    field count, a non-integer primary key, or a non-blank, non-numeric value in another numeric column.
    If the parser does not retain a malformed record's text, it is reconstructed from the fields. In valid records,
    strings are unchanged, except that ``null_markers`` become null.
    """
    raw = reader.schema(
        to_ddl(dict.fromkeys([*table.raw_columns, _CORRUPT_RECORD_COL], "string"))
    )
    raw = (
        raw.options(mode="PERMISSIVE", columnNameOfCorruptRecord=_CORRUPT_RECORD_COL)
        .format("csv")
        .load(path)
    )

    parsed = {
        name: _parse_field(col(name), data_type, null_markers)
        for name, data_type in table.raw_columns.items()
    }
    # An unclosed quote in the last field consumes the following records, which the parser treats as a single field.
    *leading_columns, last_column = table.raw_columns
    has_open_quote = col(last_column).rlike(
        rf"\n[0-9]++(?:,[^,\n]*+){{{len(leading_columns)}}}"
    )
    reason = when(isnotnull(_CORRUPT_RECORD_COL) | has_open_quote, FIELD_COUNT).when(
        parsed[table.key].isNull(), BAD_ID
    )
    for name, data_type in table.raw_columns.items():
        if data_type != "string" and name != table.key:
            reason = reason.when(
                parsed[name].isNull() & ~text.is_blank(name), BAD_NUMBER
            )
    record_text = coalesce(_CORRUPT_RECORD_COL, csv.to_csv_record(*table.raw_columns))
    error_details = struct(
        col("_metadata.file_path").alias("file"), record_text.alias("text"), "reason"
    )
    return raw.withColumn("reason", reason).select(
        *(value.alias(name) for name, value in parsed.items()),
        when(isnotnull("reason"), error_details).alias(MALFORMED_COL),
    )


def drop_malformed(records_df: DataFrame) -> DataFrame:
    return records_df.filter(isnull(MALFORMED_COL)).drop(MALFORMED_COL)


def malformed(records_df: DataFrame, *extra_columns: str) -> DataFrame:
    return records_df.filter(isnotnull(MALFORMED_COL)).select(
        f"{MALFORMED_COL}.*", *extra_columns
    )


def _parse_field(
    field: Column, data_type: str, null_markers: tuple[str, ...]
) -> Column:
    if data_type == "bigint":
        return text.to_integer(field)
    if data_type == "double":
        return coalesce(
            text.to_number(field),
            when(field.rlike(_NON_FINITE_PATTERN), field.try_cast("double")),
        )
    return when(~field.isin(*null_markers), field)
