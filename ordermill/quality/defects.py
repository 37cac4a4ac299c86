"""Generate a raw export with known defects from warehouse tables, to test cleaning at full scale.

Defects are assigned by primary key alone, so the export is deterministic and the expected counts can be computed
in advance. Every row is exported. For each column, only the first matching rule is applied.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    lit,
    negative,
    regexp_replace,
    replace,
    try_subtract,
    when,
)

from ordermill.functions import money
from ordermill.schema import (
    CUSTOMERS,
    DEFAULT_AS_OF,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Table,
)
from ordermill.sources.tables import Tables

DUPLICATE_MODULUS = 250
FUTURE_DATE_OFFSET = timedelta(days=30)


def build_export_with_defects(
    warehouse: Tables, as_of: datetime = DEFAULT_AS_OF
) -> Tables:
    """Convert all four warehouse tables to a raw export with injected defects."""
    return Tables.of(
        customers=seed_customer_defects(warehouse.customers),
        products=seed_product_defects(warehouse.products),
        orders=seed_order_defects(warehouse.orders, as_of),
        order_items=seed_line_defects(warehouse.order_items),
    )


def seed_customer_defects(customers_df: DataFrame) -> DataFrame:
    """Remove the ``@`` from 1 in 100 emails and the domain from another 1 in 100."""
    email = (
        when(_key_has_remainder(CUSTOMERS, 100, 3), replace("email", lit("@")))
        .when(
            _key_has_remainder(CUSTOMERS, 100, 53),
            regexp_replace("email", "(?s)@.*", "@"),
        )
        .otherwise(col("email"))
    )
    return _inject_defects(
        customers_df,
        CUSTOMERS,
        email=email,
        registration_date=_format_timestamp("registration_date"),
    )


def seed_product_defects(products_df: DataFrame) -> DataFrame:
    """Uppercase 1 in 7 product names and lowercase another 1 in 7, padding both with whitespace."""
    product_name = (
        when(
            _key_has_remainder(PRODUCTS, 7, 0),
            expr("concat('  ', upper(product_name), '  ')"),
        )
        .when(
            _key_has_remainder(PRODUCTS, 7, 1), expr("concat(lower(product_name), ' ')")
        )
        .otherwise(col("product_name"))
    )
    return _inject_defects(products_df, PRODUCTS, product_name=product_name)


def seed_order_defects(
    orders_df: DataFrame, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Inject blank customer IDs (1 in 20 orders), day-first dates (1 in 12) and future dates (1 in 1,000)."""
    customer_id = when(_key_has_remainder(ORDERS, 20, 7), "").otherwise(
        col("customer_id").cast("string")
    )
    order_date = (
        when(
            _key_has_remainder(ORDERS, 1000, 1),
            f"{as_of + FUTURE_DATE_OFFSET:%Y-%m-%d %H:%M:%S}",
        )
        .when(
            _key_has_remainder(ORDERS, 12, 5),
            expr("date_format(CAST(order_date AS date), 'dd-MM-yyyy')"),
        )
        .otherwise(_format_timestamp("order_date"))
    )
    return _inject_defects(
        orders_df, ORDERS, customer_id=customer_id, order_date=order_date
    )


def seed_line_defects(items_df: DataFrame) -> DataFrame:
    """Inject negative, zero and unparseable quantities, discounts over 100 or with ``%``, and orphaned foreign keys."""
    numeric_defects_df = items_df.withColumns(
        {
            "quantity": when(
                _key_has_remainder(ORDER_ITEMS, 33, 0), negative("quantity")
            )
            .when(_key_has_remainder(ORDER_ITEMS, 200, 1), 0.0)
            .otherwise(col("quantity")),
            "discount_percent": when(
                _key_has_remainder(ORDER_ITEMS, 300, 2), 150.0
            ).otherwise(col("discount_percent")),
        }
    )
    is_unparseable = _key_has_remainder(ORDER_ITEMS, 400, 3) & ~_key_has_remainder(
        ORDER_ITEMS, 33, 0
    )
    percent_sign = when(_key_has_remainder(ORDER_ITEMS, 100, 9), "%").otherwise("")
    return _inject_defects(
        numeric_defects_df,
        ORDER_ITEMS,
        quantity=when(is_unparseable, "abc").otherwise(_format_number("quantity")),
        discount_percent=concat(_format_number("discount_percent"), percent_sign),
        order_id=_negate_if(_key_has_remainder(ORDER_ITEMS, 500, 3), "order_id"),
        product_id=_negate_if(_key_has_remainder(ORDER_ITEMS, 97, 5), "product_id"),
    )


def _key_has_remainder(table: Table, modulus: int, remainder: int) -> Column:
    return expr(f"pmod({table.key}, {modulus}) = {remainder}")


def _inject_defects(df: DataFrame, table: Table, **replacements: Column) -> DataFrame:
    copies = when(
        _key_has_remainder(table, DUPLICATE_MODULUS, 0), expr("array(1, 2)")
    ).otherwise(expr("array(1)"))
    return (
        df.withColumns(replacements)
        .withColumn("copy", explode(copies))
        .select(*table.raw_columns)
    )


def _negate_if(condition: Column, key: str) -> Column:
    return when(condition, try_subtract(lit(0), key)).otherwise(col(key))


def _format_number(column: str) -> Column:
    """Format a number with two decimals, no exponent and no negative zero. Non-finite values become null."""
    large_value_text = expr(
        f"CASE WHEN abs({column}) < double('Infinity') THEN format_string('%.2f', {column}) END"
    )
    return when(
        expr(f"abs({column}) < 1e16"),
        money.round_to_two_decimals(column).cast("string"),
    ).otherwise(large_value_text)


def _format_timestamp(column: str) -> Column:
    return expr(f"substring_index(CAST({column} AS string), '.', 1)")
