"""Parsing and normalisation of user-entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    initcap,
    lit,
    regexp_extract_all,
    transform,
    when,
)

# The characters with the Unicode White_Space property; Spark's built-in trim removes only the ASCII space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Validation patterns for email addresses, decimal numbers and integers. None backtracks, so each runs in linear time.
# An address has no whitespace, one @ after its first character, and a dot inside its domain.
EMAIL_PATTERN = r"(?U)\A[^@\s]++@[^@\s][^@\s.]*+\.[^@\s]++\z"
NUMBER_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]++$"

# Fast path: nearly all numbers match these and are parsed without trimming, which would dominate the run time.
_PLAIN_NUMBER = r"\A-?[0-9]{1,18}+(?:\.[0-9]++)?\z"
_PLAIN_INTEGER = r"\A[0-9]++\z"

# Strings that exports use for a missing value in a text column.
NULL_MARKERS = ("", "NULL")

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether the trimmed text is one of ``NULL_MARKERS``. Null for null."""
    return trimmed(text).isin(*NULL_MARKERS)


def is_email(text: Column | str) -> Column:
    """Check whether the trimmed text matches the email address pattern. False for null."""
    return coalesce(trimmed(text).rlike(EMAIL_PATTERN), lit(False))


def title_case(text: Column | str) -> Column:
    """Capitalise every run of cased letters, so that ``uSB-c 4k`` becomes ``Usb-C 4K``.

    ``initcap`` only guarantees a word boundary after a space, so the text is first split at every other boundary.
    """
    segments = regexp_extract_all(text, lit(f"[ {_CASED}]*+[^{_CASED}]*+"), 0)
    return array_join(transform(segments, initcap), "")


def to_number(text: Column) -> Column:
    """Parse trimmed decimal text as a finite double, else null. A bare cast would also accept ``nan`` and ``3f``."""
    number = trimmed(text).try_cast("double")
    is_number = trimmed(text).rlike(NUMBER_PATTERN) & (F.abs(number) < float("inf"))
    return when(text.rlike(_PLAIN_NUMBER), text.try_cast("double")).when(
        is_number, number
    )


def to_integer(text: Column) -> Column:
    """Parse trimmed ASCII digits with an optional sign as a 64-bit integer, else null."""
    is_integer = trimmed(text).rlike(INTEGER_PATTERN)
    return (
        when(text.rlike(_PLAIN_INTEGER), text)
        .when(is_integer, trimmed(text))
        .try_cast("bigint")
    )
