"""Check column expressions against Python arithmetic and hand-written examples. All test strings are synthetic."""

import math
import re
import time
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col

from ordermill.analyses.queries import moving_average, top_products_by_revenue
from ordermill.functions import dates, money, text
from ordermill.sources.tables import create_small_dataframe
from tests.awkward import DISCOUNTS, PRICES, QUANTITIES
from tests.support import rows_of


def evaluate(spark, column_fn, inputs) -> dict:
    df = create_small_dataframe(spark, [(value,) for value in inputs], "value string")
    return dict(rows_of(df.select("value", column_fn(col("value")).alias("result"))))


def cents(number: float | None) -> Decimal | None:
    if number is None or not math.isfinite(number):
        return None
    return Decimal(repr(number)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_revenue_is_exact_for_typical_and_edge_case_values(spark):
    lines = list(
        product(
            [*QUANTITIES, 9999.99, 1e9],
            [*PRICES, 999999.99, 1e6],
            [*DISCOUNTS, -499.99],
        )
    )
    schema = "line int, quantity double, unit_price double, discount_percent double"
    revenue_df = money.with_revenue(
        create_small_dataframe(
            spark, [(n, *line) for n, line in enumerate(lines)], schema
        )
    )

    with localcontext(prec=60):
        rounded = [tuple(map(cents, line)) for line in lines]
        expected = [
            None if None in (q, p, d) else q * p * (100 - d) / 100
            for q, p, d in rounded
        ]
        expected_total = sum(filter(None, expected))
    assert rows_of(revenue_df.groupBy("line").agg(money.revenue_total())) == list(
        enumerate(expected)
    )
    assert rows_of(revenue_df.agg(money.revenue_total())) == [(expected_total,)]
    assert revenue_df.filter("NOT is_priced").count() == expected.count(None)


@pytest.mark.parametrize(
    ("lines", "revenue", "units"),
    [
        ([(1e16, 1.0, 0.0)], 1e16, 1e16),
        ([(1.0, 1.0, -1e10)], 100_000_001, 1),
        ([(9e9, 1e10, 0.0)] * 200, 1.8e22, 1.8e12),
        ([(1e11, 9e12, 0.0), (1.0, 0.03, 50.0), (1e11, -9e12, 0.0)], 0.02, 2e11 + 1),
    ],
)
def test_large_amounts_do_not_lose_precision(spark, shop, lines, revenue, units):
    data_dir = shop(
        dw_products=[(1, "Lamp", None, None, None)],
        dw_orders=[(1, 1, None, None, None)],
        dw_order_items=[(n, 1, 1, *line) for n, line in enumerate(lines)],
    )
    assert rows_of(top_products_by_revenue(spark, data_dir)) == [
        (1, "Lamp", revenue, units)
    ]
    assert rows_of(moving_average(spark, data_dir)) == [(None, revenue, revenue)]


@pytest.mark.parametrize(
    "lines", [[(1e300, 1.0, 0.0)], [(1e12, 1e12, 0.0)], [(1e11, 9e12, 0.0)] * 2]
)
def test_amount_overflow_raises_error(spark, lines):
    df = create_small_dataframe(
        spark, lines, "quantity double, unit_price double, discount_percent double"
    )
    with pytest.raises(Exception, match=r"Amounts must be below 10\^24"):
        money.with_revenue(df).agg(money.revenue_total()).collect()


def test_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    rng = Random(0)
    pairs = [
        ("1", "200"),
        ("-1", "200"),
        ("1", "-8"),
        ("4999999.99999999", "1000000000"),
        ("1e20", "3"),
    ]
    pairs += [
        (f"{rng.randint(-(10**14), 10**14)}e-8", f"{rng.randint(1, 10**11)}e-8")
        for _ in range(200)
    ]
    pairs = [
        (Decimal(numerator), Decimal(denominator)) for numerator, denominator in pairs
    ]

    def compute_expected_ratio(numerator: Decimal, denominator: Decimal) -> float:
        exact = Fraction(numerator) / Fraction(denominator)
        return math.copysign(math.floor(abs(exact) * 100 + Fraction(1, 2)) / 100, exact)

    df = create_small_dataframe(
        spark,
        [*pairs, (Decimal(1), Decimal(0))],
        f"top {money.MONEY_TYPE}, bottom {money.MONEY_TYPE}",
    )
    assert rows_of(df.withColumn("ratio", money.ratio("top", "bottom"))) == sorted(
        [(1, 0, None), *((*pair, compute_expected_ratio(*pair)) for pair in pairs)]
    )


def test_title_case_matches_python(spark):
    names = [
        "uSB-c hub",
        "4k",
        "traveller's",
        "CAFÉ",
        "non-fiction",
        "a  b\tc",
        "ǆungla",
        "ßeta",
        "ΟΔΟΣ",
        "x李y",
        "",
    ]
    names += ["a😀b", "e\u0301tude", "𐐀𐐀 𐐨𐐨", "a.b_c 1st (x)", "aⓑc"]
    assert evaluate(spark, text.title_case, [*names, None]) == {
        None: None,
        **{name: name.title() for name in names},
    }


def test_trimming_strips_only_unicode_whitespace(spark):
    expected = {
        "\t\u00a0 a b\u3000\n": "a b",
        "\u200ba": "\u200ba",
        "\u0085": "",
        None: None,
    }
    assert evaluate(spark, text.trimmed, expected) == expected


def test_email_validation(spark):
    valid = ["a@b.co", " a@b.co\u00a0", "A.B@C.D.E", "a@b.co\n"]
    invalid = [
        "ab.co",
        "a@",
        "a@b",
        "a b@c.d",
        "a\u00a0b@c.d",
        "a@b@c.d",
        "a@.b",
        "",
        None,
    ]
    expected = {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)}
    assert evaluate(spark, text.is_email, expected) == expected


def test_email_validation_matches_backtracking_regex_in_linear_time(spark):
    inputs = [
        "".join(chars)
        for length in range(8)
        for chars in product("a@. ", repeat=length)
    ]
    expected = {
        value: bool(re.fullmatch(r"[^@\s]+@[^@\s]+\.[^@\s]+", value.strip()))
        for value in inputs
    }
    assert evaluate(spark, text.is_email, inputs) == expected

    pathological_inputs = ["a@" + "." * 10**6 + "@", "a@" + "b." * 500_000 + " c"]
    start_time = time.monotonic()
    assert set(evaluate(spark, text.is_email, pathological_inputs).values()) == {False}
    assert time.monotonic() - start_time < 5


def test_to_number_parses_only_finite_decimal_strings(spark):
    invalid = [
        "nan",
        "inf",
        "3f",
        "5d",
        "1,5",
        "0x10",
        "1e999",
        "٣",
        "1 2",
        ".",
        "e1",
        "",
        None,
    ]
    expected = {
        "2.00": 2.0,
        "+2": 2.0,
        "1e1": 10.0,
        "\u00a0-.5\t": -0.5,
        "5.": 5.0,
        **dict.fromkeys(invalid),
    }
    assert evaluate(spark, text.to_number, expected) == expected


def test_to_integer_parses_only_64_bit_integers(spark):
    invalid = ["3.0", "1e1", "guest", "NULL", str(2**63), "", None]
    expected = {"007": 7, " +4 ": 4, str(-(2**63)): -(2**63), **dict.fromkeys(invalid)}
    assert evaluate(spark, text.to_integer, expected) == expected


def test_standard_date_parsing_ignores_daylight_saving(spark_at_scale):
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "2024-01-01T10:00:00",
        "2024-01-01",
    ]
    expected = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(invalid),
    }
    assert evaluate(spark_at_scale, dates.from_standard_format, expected) == expected


def test_parses_nonstandard_date_formats(spark):
    valid = dict.fromkeys(
        ["1-2-2024", "01-02-2024", "2024-02-01", "2024/02/01", "fEB 1 2024"],
        datetime(2024, 2, 1),
    )
    expected = {
        **valid,
        **dict.fromkeys(
            ["31-4-2024", "2024/02-01", "Foo 1 2024", "1-2-24", "today", "", None]
        ),
    }
    assert evaluate(spark, dates.from_other_formats, expected) == expected


def test_parse_with_pattern_ignores_daylight_saving(spark_at_scale):
    invalid = [
        "2024-02-30T10:00:00",
        "2024-01-01T10:00:00 or so",
        "2024-01-01",
        '"',
        "",
        None,
    ]
    expected = {
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(invalid),
    }
    pattern = "yyyy-MM-dd'T'HH:mm:ss"
    assert (
        evaluate(
            spark_at_scale,
            lambda value: dates.parse_with_pattern(value, pattern),
            expected,
        )
        == expected
    )
