"""Shared SQL helpers for the ``plain_sql`` modules.

Those modules are straightforward reference implementations in DuckDB SQL. They are not built for scale and use none
of the library's Spark code. They document what each job computes, and the tests compare job output against them.
"""

AS_OF = "TIMESTAMP '2026-08-09 00:00:00'"
STATUSES = "['PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED']"
CUSTOMER_TYPES = "['REGULAR', 'PREMIUM', 'VIP']"

_WHITESPACE = r"\t-\r\x{85}\p{Z}"


def to_decimal(number: str) -> str:
    """Build SQL that casts a double to a two-place decimal, or null if it is not finite."""
    return f"CASE WHEN isfinite({number}) THEN CAST(CAST({number} AS VARCHAR) AS DECIMAL(18, 2)) END"


def rounded(amount: str) -> str:
    return f"CAST(round({amount}, 2) AS DOUBLE)"


def ratio(numerator: str, denominator: str) -> str:
    """Build SQL for an exact quotient rounded to two places, half away from zero, using integer arithmetic."""
    dividend, divisor = (
        f"CAST(CAST({operand} AS DECIMAL(38, 8)) * 100000000 AS HUGEINT)"
        for operand in (numerator, denominator)
    )
    hundredths = (
        f"(200 * abs({dividend}) + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    )
    return f"CAST(sign({dividend}) * sign({divisor}) * ({hundredths}) AS DOUBLE) / 100"


def percent(numerator: str, denominator: str) -> str:
    return ratio(f"100 * ({numerator})", denominator)


def trimmed(text: str) -> str:
    return f"regexp_replace({text}, '^[{_WHITESPACE}]+|[{_WHITESPACE}]+$', '', 'g')"


def is_email(text: str) -> str:
    part_pattern = f"[^@{_WHITESPACE}]+"
    return f"coalesce(regexp_full_match({trimmed(text)}, '{part_pattern}@{part_pattern}[.]{part_pattern}'), false)"


def number(text: str) -> str:
    value = f"TRY_CAST({trimmed(text)} AS DOUBLE)"
    is_decimal = f"regexp_full_match({trimmed(text)}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_decimal} AND isfinite({value}) THEN {value} END"


def parse_integer(text: str) -> str:
    return f"CASE WHEN regexp_full_match({trimmed(text)}, '[+-]?[0-9]+') THEN TRY_CAST({trimmed(text)} AS BIGINT) END"


def union(*queries: str) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)
