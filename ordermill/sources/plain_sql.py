"""DuckDB SQL equivalents of file ingestion and export; see :mod:`ordermill.functions.plain_sql`."""

from ordermill.functions.plain_sql import union
from ordermill.quality.plain_sql import CLEAN_CUSTOMERS, CLEANED

_FIELDS = ("order_id", "customer_id", "order_date", "status", "region_code")
_RECORD_PATTERN = ",".join('("(?:[^"]|"")*"|[^",]*)' for _ in _FIELDS)
_VALUES = ", ".join(
    f"""nullif(nullif(if(starts_with(f.{name}, '"'), replace(f.{name}[2:-2], '""', '"'), f.{name}), ''), 'NULL')
        AS {name}"""
    for name in _FIELDS
)

DELIVERED_ORDERS = rf"""
    SELECT * REPLACE (TRY_CAST(order_id AS BIGINT) AS order_id)
    FROM (SELECT file_name, {_VALUES}
          FROM (SELECT file_name, regexp_extract(regexp_replace(line, '\r$', ''), '^{_RECORD_PATTERN}$', {list(_FIELDS)}) AS f
                FROM order_csv_lines WHERE line_no <> 1))
    WHERE regexp_full_match(order_id, '[0-9]+') AND TRY_CAST(order_id AS BIGINT) IS NOT NULL"""

EXPORTED_CUSTOMERS = f"""
    SELECT customer_id, nullif(customer_name, '') AS customer_name, nullif(email, '') AS email, registration_date,
           nullif(customer_type, '') AS customer_type, email_valid::INT AS email_valid
    FROM ({CLEAN_CUSTOMERS})"""

EXPORTED_ROW_COUNTS = union(
    *(
        f"SELECT '{table}' AS table_name, count(*) AS row_count FROM ({query})"
        for table, query in CLEANED.items()
    )
)
