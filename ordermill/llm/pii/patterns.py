"""Regex detection of PII in standard formats, with validation rules for each kind."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = EMAIL, IP, CARD, PHONE = "email", "ip", "card", "phone"

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMBER_PATTERNS = {
    IP: re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    CARD: re.compile(r"[0-9](?:[ -]?[0-9])++"),
    PHONE: re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
# Fast prefilter: every match of _NUMBER_PATTERNS is contained in a match of this pattern.
_NUMERIC_RUN = re.compile(r"[+0-9][ ().0-9-]*+")

_AT = r"(?: ?@ ?| ?[\[({<]at[\])}>] ?)"
_DOT = r"(?:\.| \. | dot | ?[\[({<]dot[\])}>] ?)"
_OBFUSCATED_EMAIL = re.compile(
    rf"[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++", re.IGNORECASE
)
_OBFUSCATED_IP = re.compile(r"[0-9]++(?:(?:\.|\[\.\]|\(\.\))[0-9]++){3}")
_GROUPED_DIGITS = re.compile(r"[+(]?[0-9][ ()./0-9-]*[0-9]")
_MORE_DIGITS = re.compile(r"[ ./-]?[0-9]")
_DATE = re.compile(
    r"\b(?:[0-9]{4}([-./])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-./])[0-9]{1,2}\2[0-9]{4})\b"
)


class Span(NamedTuple):
    """A PII span in code point offsets, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the spans from :func:`find_candidate_spans` whose digits are valid for their kind."""
    return [
        span
        for span in find_candidate_spans(text)
        if has_valid_digits(span.kind, text[span.start : span.end])
    ]


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping pattern matches for each kind in turn. Runs in linear time."""
    # Match the domain first: searching from the local part would take quadratic time on long runs of letters.
    cursor = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        if start < domain.start():
            yield Span(EMAIL, start, domain.end())
        cursor = domain.end() if start < domain.start() else domain.start()

    numeric_runs = [match.span() for match in _NUMERIC_RUN.finditer(text)]
    for kind, pattern in _NUMBER_PATTERNS.items():
        for run in numeric_runs:
            for match in pattern.finditer(text, *run):
                yield Span(kind, *match.span())


def has_valid_digits(kind: str, value: str) -> bool:
    """Check whether the digits in ``value`` are valid for ``kind``.

    IP octets must be at most 255, cards need 13 to 19 digits and a valid Luhn checksum, and phones need 9 to 15 digits.
    """
    digit_groups = re.findall("[0-9]+", value)
    digits = "".join(digit_groups)
    if kind == IP:
        return all(int(octet.lstrip("0")[:4] or "0") <= 255 for octet in digit_groups)
    if kind == CARD:
        return 13 <= len(digits) <= 19 and _passes_luhn(digits)
    return kind == EMAIL or 9 <= len(digits) <= 15


def is_plausible(text: str, span: Span) -> bool:
    """Check whether a span is plausible for its kind, allowing obfuscated and non-standard formats.

    Fragments of longer numbers are rejected. Dates and unformatted digit strings are not accepted as phone numbers.
    """
    kind, start, end = span
    value = text[start:end]
    pattern = {EMAIL: _OBFUSCATED_EMAIL, IP: _OBFUSCATED_IP}.get(kind, _GROUPED_DIGITS)
    adjacent_chars = text[max(start - 2, 0) : start][::-1], text[end : end + 2]
    is_fragment = kind != EMAIL and any(map(_MORE_DIGITS.match, adjacent_chars))
    is_invalid_phone = kind == PHONE and (
        value.isdigit() or _DATE.search(value) or _OBFUSCATED_IP.match(value)
    )
    return (
        bool(pattern.fullmatch(value))
        and not is_fragment
        and not is_invalid_phone
        and has_valid_digits(kind, value)
    )


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
