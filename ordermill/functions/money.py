"""Exact money arithmetic.

Quantities, prices and discounts are stored as doubles, but a floating-point sum depends on the order of its terms,
and therefore on partitioning. Every amount is instead computed exactly and rounded once, at the very end, half away
from zero. NaN and infinity are treated as null. An amount of 10^24 or more cannot be represented exactly; it fails
the job with an overflow error and is never silently dropped.

Arguments are column names or SQL expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# A scale of 8 holds the product of three two-decimal inputs and a percentage. The precision leaves headroom to add
# and multiply amounts without reaching Spark's limit of 38, beyond which it silently reduces the scale.
WHOLE_DIGITS = 24
MONEY_TYPE = f"decimal({WHOLE_DIGITS + 8},8)"
_TWO_DECIMAL_TYPE = f"decimal({WHOLE_DIGITS + 2},2)"


def is_purchase() -> Column:
    """Check whether an order line is a purchase: its quantity is finite and positive."""
    return expr("quantity > 0 AND quantity < double('Infinity')")


def round_to_two_decimals(number: str) -> Column:
    """Round a double to two decimal places."""
    return expr(_two_decimals_sql(number))


def extended_price(quantity: str, price: str) -> Column:
    """Multiply quantity by price, rounding each to two decimal places first."""
    product = f"try_multiply({_two_decimals_sql(quantity)}, {_two_decimals_sql(price)})"
    return expr(
        _raise_on_overflow_sql(f"try_cast({product} AS {MONEY_TYPE})", quantity, price)
    )


def with_revenue(lines: DataFrame) -> DataFrame:
    """Add the columns that :func:`revenue_total` needs, and an ``is_priced`` flag for lines that have revenue.

    Revenue is ``quantity * unit_price * (1 - discount_percent / 100)``, each input first rounded to two decimals.
    Decimals would take half the scan time, so it is stored as two integers: ``_lots`` in units of 10^10 and ``_rest``
    in units of 10^-8. Typical values take a fast path: they already have two decimals and their product fits ``_rest``.
    """
    input_limits = {"quantity": 10**4, "unit_price": 10**6, "discount_percent": 500}
    is_fast_path = " AND ".join(
        _is_whole_hundredths_sql(column, limit)
        for column, limit in input_limits.items()
    )
    quantity, price, discount = map(_to_hundredths_sql, input_limits)
    fast_path_sql = f"{quantity} * {price} * (10000 - {discount})"

    quantity, price, discount = (
        f"try_cast({column} AS decimal(37,2))" for column in input_limits
    )
    cents = f"try_multiply(try_multiply({quantity}, {price}), 100 - {discount})"
    fallback_sql = _raise_on_overflow_sql(
        f"try_cast({cents} AS decimal({WHOLE_DIGITS + 8},6))", *input_limits
    )
    return (
        lines.selectExpr("*", f"{is_fast_path} AS _is_everyday")
        .selectExpr("*", f"if(_is_everyday, NULL, {fallback_sql}) AS _cents")
        .selectExpr(
            "* EXCEPT (_is_everyday, _cents)",
            f"if(_is_everyday, 0, _cents div {10**12}) AS _lots",
            f"if(_is_everyday, {fast_path_sql}, bigint(_cents % {10**12} * {10**6})) AS _rest",
        )
        .selectExpr("*", f"{_all_finite_sql(*input_limits)} AS is_priced")
    )


def revenue_total() -> Column:
    """Aggregate lines from :func:`with_revenue` into their exact ``revenue``, or null if no line is priced.

    ``_rest`` is summed in separate digit groups, which keeps the integer sums far from overflowing.
    """
    lots_sum = "sum(_lots)"
    high_sum = f"sum(_rest div {10**10})"
    middle_sum = "sum(_rest div 100000 % 100000)"
    low_sum = "sum(_rest % 100000)"
    integer_total = f"try_add(try_add(try_multiply({high_sum}, {10**10}), try_multiply({middle_sum}, 100000)), {low_sum})"
    decimal_subtotal = (
        f"{lots_sum} * {10**10}BD + {high_sum} * 100BD + {middle_sum} * 0.001"
    )
    decimal_total = _cast_money_sql(
        f"{_cast_money_sql(decimal_subtotal)} + {low_sum} * 0.00000001"
    )
    return expr(
        f"CAST(coalesce(if({lots_sum} = 0, {integer_total}, NULL) * 0.00000001, {decimal_total}) AS {MONEY_TYPE}) AS revenue"
    )


def total(amount: str) -> Column:
    """Sum an amount exactly, ignoring nulls. The sum is null if there are no non-null values."""
    return expr(_cast_money_sql(f"sum({amount})"))


def checked_amount(amount: str) -> Column:
    """Cast a plain sum of amounts to ``MONEY_TYPE``. Like :func:`total`, this fails the job on overflow."""
    return expr(_cast_money_sql(amount))


def round_for_report(amount: str) -> Column:
    """Round an exact amount to two decimal places and cast it to a double for reporting."""
    return expr(f"CAST(round({amount}, 2) AS double)")


def ratio(numerator: str, denominator: str) -> Column:
    """Return a quotient rounded for reporting, or null if the denominator is zero.

    Decimal division rounds, and double rounding could turn 0.00499999999 into 0.01. Subtracting the remainder
    first makes the division exact at three decimal places, which is all that the final rounding needs.
    """
    dividend = f"(CAST({numerator} AS decimal({WHOLE_DIGITS + 10},8)) * 1000)"
    dividend = f"CAST({dividend} AS decimal(37,8))"
    divisor = f"CAST({denominator} AS {MONEY_TYPE})"
    return round_for_report(
        f"CAST(try_divide({dividend} - try_mod({dividend}, {divisor}), {divisor}) AS decimal(32,0)) * 0.001"
    )


def percent(numerator: str, denominator: str) -> Column:
    """Return ``100 * numerator / denominator`` rounded for reporting, or null if the denominator is zero."""
    return ratio(f"100 * ({numerator})", denominator)


def _two_decimals_sql(number: str) -> str:
    return f"""CASE WHEN {_is_whole_hundredths_sql(number, below=10**12)}
                    THEN CAST({_to_hundredths_sql(number)} * 0.01 AS {_TWO_DECIMAL_TYPE})
                    ELSE {_raise_on_overflow_sql(f"try_cast({number} AS {_TWO_DECIMAL_TYPE})", number)} END"""


def _cast_money_sql(amount: str) -> str:
    return _raise_on_overflow_sql(f"try_cast({amount} AS {MONEY_TYPE})", amount)


def _raise_on_overflow_sql(try_expr: str, *inputs: str) -> str:
    """Wrap ``try_expr`` in SQL that raises an error if it is null even though all inputs are finite numbers."""
    message = f"Amounts must be below 10^{WHOLE_DIGITS} to stay exact. One that is too large comes from: "
    error = f"raise_error('{message}' || concat_ws(', ', {', '.join(f'string({value})' for value in inputs)}))"
    return f"coalesce({try_expr}, if({_all_finite_sql(*inputs)}, {error}, NULL))"


def _all_finite_sql(*numbers: str) -> str:
    return " AND ".join(
        f"(abs({number}) < double('Infinity')) IS TRUE" for number in numbers
    )


def _is_whole_hundredths_sql(number: str, below: int) -> str:
    return f"abs({number}) < {below} AND rint(({number}) * 100) / 100 = {number}"


def _to_hundredths_sql(number: str) -> str:
    return f"CAST(rint(({number}) * 100) AS bigint)"
