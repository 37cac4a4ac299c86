"""Validation, cleaning and other data quality jobs in plain DuckDB SQL; see :mod:`ordermill.functions.plain_sql`."""

from ordermill.functions.plain_sql import (
    AS_OF,
    CUSTOMER_TYPES,
    STATUSES,
    to_decimal,
    parse_integer,
    is_email,
    number,
    percent,
    trimmed,
    union,
)
from ordermill.schema import TABLES

# Date formats accepted by cleaning, in priority order, each mapped to the regex the input must match.
_DATE_FORMATS = {
    "%Y-%m-%d %H:%M:%S": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    "%d-%m-%Y": r"\d\d?-\d\d?-\d{4}",
    "%Y-%m-%d": r"\d{4}-\d\d-\d\d",
    "%Y/%m/%d": r"\d{4}/\d\d/\d\d",
    "%b %d %Y": r"[A-Za-z]{3} \d\d? \d{4}",
}


def _parse_timestamp_sql(column: str, num_formats: int) -> str:
    parse_exprs = (
        f"CASE WHEN regexp_full_match({trimmed(column)}, '{regex}') THEN try_strptime({trimmed(column)}, '{fmt}') END"
        for fmt, regex in list(_DATE_FORMATS.items())[:num_formats]
    )
    return f"coalesce({', '.join(parse_exprs)})"


_DISCOUNT = number("replace(discount_percent, '%', '')")
_IS_ORPHANED_ORDER_ID = (
    "NOT coalesce(order_id IN (SELECT order_id FROM raw_orders), false)"
)
_IS_INVALID_PRODUCT_ID = (
    "NOT coalesce(product_id IN (SELECT product_id FROM raw_products), false)"
)
_TITLE_CASE_NAME = rf"""array_to_string(list_transform(
    regexp_extract_all({trimmed("product_name")}, '[\p{{Lu}}\p{{Ll}}\p{{Lt}}]+|[^\p{{Lu}}\p{{Ll}}\p{{Lt}}]+|^$'),
    lambda run: upper(run[1]) || lower(run[2:])), '')"""

CLEAN_CUSTOMERS = f"""
    SELECT customer_id, customer_name, email, {_parse_timestamp_sql("registration_date", 1)} AS registration_date, customer_type,
           {is_email("email")} AS email_valid
    FROM (SELECT DISTINCT * FROM raw_customers)"""

CLEAN_PRODUCTS = f"SELECT * REPLACE ({_TITLE_CASE_NAME} AS product_name) FROM (SELECT DISTINCT * FROM raw_products)"

CLEAN_ORDERS = f"""
    SELECT order_id, customer AS customer_id, customer IS NULL AS customer_id_missing,
           placed AS order_date, coalesce(placed > {AS_OF}, false) AS is_future_dated, status, region_code
    FROM (SELECT DISTINCT *, {parse_integer("customer_id")} AS customer, {_parse_timestamp_sql("order_date", 5)} AS placed
          FROM raw_orders)"""

VALIDATED_ORDER_ITEMS = f"""
    SELECT *, CASE WHEN units IS NULL OR discount IS NULL THEN 'unparseable_numeric'
                   WHEN {_IS_ORPHANED_ORDER_ID} THEN 'orphaned_order_id'
                   WHEN {_IS_INVALID_PRODUCT_ID} THEN 'invalid_product_id' END AS reason
    FROM (SELECT DISTINCT *, {number("quantity")} AS units, {_DISCOUNT} AS discount FROM raw_order_items)"""

CLEAN_ORDER_ITEMS = f"""
    SELECT item_id, order_id, product_id, units AS quantity, unit_price, least(discount, 100) AS discount_percent
    FROM ({VALIDATED_ORDER_ITEMS}) WHERE reason IS NULL"""

REJECTED_ORDER_ITEMS = f"SELECT * EXCLUDE (units, discount) FROM ({VALIDATED_ORDER_ITEMS}) WHERE reason IS NOT NULL"

CLEANED = {
    "customers": CLEAN_CUSTOMERS,
    "products": CLEAN_PRODUCTS,
    "orders": CLEAN_ORDERS,
    "order_items": CLEAN_ORDER_ITEMS,
}


def _count_sql(labels: str, source: str, condition: str = "true") -> str:
    """Build a query that returns one row: the space-separated ``labels`` and the count of rows matching ``condition``."""
    return f"SELECT {', '.join(map(repr, labels.split()))}, count(*) FROM {source} WHERE {condition}"


def _repeats(source: str) -> str:
    return f"(FROM {source} EXCEPT ALL SELECT DISTINCT * FROM {source})"


def _issue_counts_sql(
    sources: dict[str, str],
    is_customer_missing: str,
    order_date: str,
    units: str,
    discount: str,
) -> str:
    checks = {
        "customers missing_customer_name": "customer_name IS NULL",
        "customers invalid_emails": f"NOT {is_email('email')}",
        "products missing_product_name": "product_name IS NULL",
        "products messy_name_whitespace": f"product_name <> {trimmed('product_name')}",
        "orders missing_customer_id": is_customer_missing,
        "orders invalid_date_format": f"{order_date} IS NULL",
        "orders future_dated_orders": f"{order_date} > {AS_OF}",
        "order_items orphaned_order_id": _IS_ORPHANED_ORDER_ID,
        "order_items invalid_product_id": _IS_INVALID_PRODUCT_ID,
        "order_items negative_quantity": f"{units} < 0",
        "order_items zero_quantity": f"{units} = 0",
        "order_items quantity_stored_as_text": f"quantity IS NOT NULL AND {units} IS NULL",
        "order_items discount_over_100": f"{discount} > 100",
    }
    return union(
        *(
            _count_sql(f"{table} duplicate_rows", _repeats(source))
            for table, source in sources.items()
        ),
        *(
            _count_sql(labels, sources[labels.split()[0]], condition)
            for labels, condition in checks.items()
        ),
    )


_RAW_ISSUES = _issue_counts_sql(
    {table: f"raw_{table}" for table in CLEANED},
    f"coalesce({trimmed('customer_id')}, '') IN ('', 'NULL')",
    _parse_timestamp_sql("order_date", 2),
    number("quantity"),
    _DISCOUNT,
)
_CLEANED_ISSUES = _issue_counts_sql(
    {table: f"({query})" for table, query in CLEANED.items()},
    "customer_id IS NULL",
    "order_date",
    "quantity",
    "discount_percent",
)

EXPORT_ISSUES = f"FROM ({_RAW_ISSUES}) AS issues(table_name, check_name, issue_count)"

ISSUES_BEFORE_AND_AFTER = f"""
    FROM ({_RAW_ISSUES}) AS exported(table_name, check_name, before_count)
    JOIN ({_CLEANED_ISSUES}) AS cleaned(table_name, check_name, after_count) USING (table_name, check_name)"""

_LOG_ENTRIES = union(
    *(
        _count_sql(f"{table} duplicate_rows_removed", _repeats(f"raw_{table}"))
        for table in CLEANED
    ),
    _count_sql(
        "customers invalid_emails_flagged", f"({CLEAN_CUSTOMERS})", "NOT email_valid"
    ),
    _count_sql(
        "products product_names_normalized",
        "(SELECT DISTINCT * FROM raw_products)",
        f"product_name <> {_TITLE_CASE_NAME}",
    ),
    _count_sql(
        "orders missing_customer_id_flagged", f"({CLEAN_ORDERS})", "customer_id_missing"
    ),
    _count_sql(
        "orders future_dated_orders_flagged", f"({CLEAN_ORDERS})", "is_future_dated"
    ),
    _count_sql(
        "orders date_format_fixed",
        "(SELECT DISTINCT * FROM raw_orders)",
        f"{_parse_timestamp_sql('order_date', 1)} IS NULL AND {_parse_timestamp_sql('order_date', 5)} IS NOT NULL",
    ),
    *(
        _count_sql(
            f"order_items {reason}_rows_dropped",
            f"({REJECTED_ORDER_ITEMS})",
            f"reason = '{reason}'",
        )
        for reason in ("unparseable_numeric", "orphaned_order_id", "invalid_product_id")
    ),
    _count_sql(
        "order_items discount_over_100_capped",
        f"({VALIDATED_ORDER_ITEMS})",
        "reason IS NULL AND discount > 100",
    ),
)

CLEANING_LOG = f"FROM ({_LOG_ENTRIES}) AS entries(table_name, check_name, row_count)"


def _violation_count_sql(
    table: str, column: str, constraint_kind: str, condition: str
) -> str:
    return _count_sql(
        f"{table} {column} {constraint_kind}",
        f"(SELECT DISTINCT * FROM raw_{table})",
        condition,
    )


_VIOLATIONS = union(
    *(
        f"""SELECT '{table.name}', '{table.key}', 'primary_key', count(*) - count(DISTINCT {table.key})
            FROM (SELECT DISTINCT * FROM raw_{table.name})"""
        for table in TABLES
    ),
    _violation_count_sql(
        "customers", "customer_name", "not_null", "customer_name IS NULL"
    ),
    _violation_count_sql(
        "products", "product_name", "not_null", "product_name IS NULL"
    ),
    _violation_count_sql("order_items", "order_id", "not_null", "order_id IS NULL"),
    _violation_count_sql("order_items", "product_id", "not_null", "product_id IS NULL"),
    _violation_count_sql(
        "customers",
        "customer_type",
        "allowed_values",
        f"customer_type NOT IN {CUSTOMER_TYPES}",
    ),
    _violation_count_sql(
        "orders", "status", "allowed_values", f"status NOT IN {STATUSES}"
    ),
    _violation_count_sql(
        "orders",
        "customer_id",
        "foreign_key",
        f"""{parse_integer("customer_id")} IS NOT NULL
            AND {parse_integer("customer_id")} NOT IN (SELECT customer_id FROM raw_customers)""",
    ),
    _violation_count_sql(
        "order_items",
        "order_id",
        "foreign_key",
        f"order_id IS NOT NULL AND {_IS_ORPHANED_ORDER_ID}",
    ),
    _violation_count_sql(
        "order_items",
        "product_id",
        "foreign_key",
        f"product_id IS NOT NULL AND {_IS_INVALID_PRODUCT_ID}",
    ),
)

CONSTRAINT_VIOLATIONS = f"FROM ({_VIOLATIONS}) AS audit(table_name, column_name, constraint_kind, violations)"

_RAW_COLUMN_COUNTS = union(
    *(
        f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
                   count(*) FILTER ({column} IS NULL OR {f"isnan({column})" if data_type == "double" else "false"})
                       AS null_count,
                   count(*) FILTER ({trimmed(f"{column}::VARCHAR")} IN ('', 'NULL')) AS blank_count
            FROM raw_{table.name}"""
        for table in TABLES
        for column, data_type in table.raw_columns.items()
    )
)

MISSING_VALUES = f"""
    SELECT *, {percent("null_count + blank_count", "row_count")} AS missing_percent FROM ({_RAW_COLUMN_COUNTS})"""

ACCOUNT_GROUPS = f"""
    WITH RECURSIVE accounts AS (
        SELECT customer_id, CASE WHEN {is_email("email")} THEN lower({trimmed("email")}) END AS address,
               nullif(lower({trimmed("customer_name")}), '') AS person, registration_date::DATE AS day
        FROM dw_customers),
    links AS (
        SELECT a.customer_id AS one, b.customer_id AS other FROM accounts a JOIN accounts b USING (address)
        UNION SELECT a.customer_id, b.customer_id FROM accounts a JOIN accounts b USING (person, day)),
    reached AS (
        SELECT customer_id, customer_id AS member FROM accounts
        UNION SELECT customer_id, other FROM reached JOIN links ON member = one)
    SELECT customer_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_id"""


def _with_duplicates_sql(table: str, key: str) -> str:
    """Build a subquery that duplicates 1 in 250 warehouse rows and adds a non-negative ``n`` with the key's remainders."""
    modulus = 7 * 33 * 97 * 6000
    return f"""(SELECT *, {key} % {modulus} + {modulus} AS n
                FROM (FROM dw_{table} UNION ALL FROM dw_{table} WHERE {key} % 250 = 0))"""


CUSTOMERS_WITH_DEFECTS = f"""
    SELECT customer_id, customer_name,
           CASE WHEN n % 100 = 3 THEN replace(email, '@', '')
                WHEN n % 100 = 53 AND contains(email, '@') THEN split_part(email, '@', 1) || '@'
                ELSE email END AS email,
           strftime(registration_date, '%Y-%m-%d %H:%M:%S') AS registration_date, customer_type
    FROM {_with_duplicates_sql("customers", "customer_id")}"""

PRODUCTS_WITH_DEFECTS = f"""
    SELECT product_id,
           CASE n % 7 WHEN 0 THEN '  ' || upper(product_name) || '  ' WHEN 1 THEN lower(product_name) || ' '
                ELSE product_name END AS product_name,
           category, subcategory, cost_price
    FROM {_with_duplicates_sql("products", "product_id")}"""

ORDERS_WITH_DEFECTS = f"""
    SELECT order_id, if(n % 20 = 7, '', customer_id::VARCHAR) AS customer_id,
           CASE WHEN n % 1000 = 1 THEN ({AS_OF} + INTERVAL 30 DAYS)::VARCHAR
                WHEN n % 12 = 5 THEN strftime(order_date, '%d-%m-%Y')
                ELSE strftime(order_date, '%Y-%m-%d %H:%M:%S') END AS order_date,
           status, region_code
    FROM {_with_duplicates_sql("orders", "order_id")}"""

ORDER_ITEMS_WITH_DEFECTS = f"""
    SELECT item_id,
           if(n % 500 = 3, -order_id, order_id) AS order_id,
           if(n % 97 = 5, -product_id, product_id) AS product_id,
           CASE WHEN n % 33 = 0 THEN (-{to_decimal("quantity")})::VARCHAR WHEN n % 200 = 1 THEN '0.00'
                WHEN n % 400 = 3 THEN 'abc' ELSE ({to_decimal("quantity")})::VARCHAR END AS quantity,
           unit_price,
           CASE WHEN n % 300 = 2 THEN '150.00'
                ELSE ({to_decimal("discount_percent")})::VARCHAR || if(n % 100 = 9, '%', '') END AS discount_percent
    FROM {_with_duplicates_sql("order_items", "item_id")}"""


def _drift_sql(table: str, column: str, is_numeric: bool) -> str:
    value = (
        f"CASE WHEN isfinite({column}) THEN {column} + 0 END" if is_numeric else column
    )
    count_template = (
        "sum(count_if({})) OVER (ORDER BY x)" if is_numeric else "count_if({})"
    )
    abs_diff = "abs(stored * n_export - exported * n_stored)"
    distance = (
        f"max({abs_diff})::DOUBLE" if is_numeric else f"sum({abs_diff})::DOUBLE / 2"
    )
    return f"""
        WITH sides AS (SELECT true AS is_stored, {value} AS x FROM dw_{table}
                       UNION ALL SELECT false, {value} FROM ({CLEANED[table]}))
        SELECT '{table}' AS table_name, '{column}' AS column_name,
               count_if(is_stored AND x IS NULL) / nullif(count_if(is_stored), 0) AS stored_null_share,
               count_if(NOT is_stored AND x IS NULL) / nullif(count_if(NOT is_stored), 0) AS export_null_share,
               (SELECT {distance} / nullif(max(n_stored * n_export), 0)
                FROM (SELECT {count_template.format("is_stored")} AS stored, {count_template.format("NOT is_stored")} AS exported,
                             sum(count_if(is_stored)) OVER () AS n_stored,
                             sum(count_if(NOT is_stored)) OVER () AS n_export
                      FROM sides WHERE x IS NOT NULL GROUP BY x)) AS distance
        FROM sides"""


EXPORT_DRIFT = union(
    _drift_sql("customers", "customer_type", False),
    _drift_sql("products", "category", False),
    _drift_sql("products", "cost_price", True),
    *(_drift_sql("orders", column, False) for column in ("status", "region_code")),
    *(
        _drift_sql("order_items", column, True)
        for column in ("quantity", "unit_price", "discount_percent")
    ),
)
