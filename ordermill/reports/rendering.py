"""Render small result sets as human-readable tables."""

from collections.abc import Iterable, Sequence
from decimal import Decimal

# Longer values overflow their column instead of widening every row.
MAX_PADDING = 60


def render_table(headers: Sequence[str], rows: Iterable[Sequence]) -> str:
    """Render a Markdown table. Numbers are right-aligned; amounts have two decimals and thousands separators."""
    cells = [
        [(header, False) for header in headers],
        *([_format_cell(value) for value in row] for row in rows),
    ]
    widths = [
        min(MAX_PADDING, max(len(text) for text, _ in column))
        for column in zip(*cells, strict=True)
    ]
    lines = [
        [
            text.rjust(width) if is_number else text.ljust(width)
            for (text, is_number), width in zip(row, widths)
        ]
        for row in cells
    ]
    lines.insert(1, ["-" * width for width in widths])
    return "\n".join(f"| {' | '.join(line)} |" for line in lines)


def _format_cell(value: object) -> tuple[str, bool]:
    if isinstance(value, float | Decimal):
        return (
            f"{value:,.2f}"
            if abs(value) >= 1 or value == round(value, 2)
            else f"{value:.3g}"
        ), True
    text = (
        "" if value is None else " ".join(str(value).splitlines()).replace("|", r"\|")
    )
    return text, isinstance(value, int)
