"""Test rows for membership in a large set of ids without shuffling them."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from ordermill.operators.joins import fits_broadcast, join_dimension
from ordermill.operators.materialize import materialize_with_metrics, release

# Each bitmap page covers 1024 consecutive ids, one bit per id. At this limit the broadcast is about 70 MB.
MAX_PAGES = 400_000

_WORDS_PER_PAGE = 16
_PAGE = "shiftright({}, 10)"
_WORD = "int(shiftright({}, 6) & 15)"
_BIT = "shiftleft(1L, int({} & 63))"
_HAS_DUPLICATES = "_rows > " + " + ".join(
    f"bit_count(_words[{word}])" for word in range(_WORDS_PER_PAGE)
)


@dataclass(frozen=True)
class IdSet:
    """The set of values in a key column. Null is never a member.

    A set too large to broadcast as rows is broadcast as a bitmap if it fits in about ``MAX_PAGES`` pages.
    Otherwise it falls back to a regular join, with the same result.
    """

    ids: DataFrame
    key: str
    is_bitmap: bool
    _stored_pages: DataFrame | None = None
    _repeats: bool | None = None

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, *, spans: Sequence[tuple[int, int]] = ()
    ) -> Self:
        """Build a set from a key column. It is rescanned on each use, so it should come from a materialized table.

        ``spans`` are inclusive (min, max) ranges that together cover all ids. Narrow ranges avoid a page count scan.
        """
        ids = rows.select(key)
        if ids.dtypes != [(key, "bigint")] or fits_broadcast(ids):
            return cls(ids, key, False)
        if (
            spans
            and sum((max_id >> 10) - (min_id >> 10) + 1 for min_id, max_id in spans)
            <= MAX_PAGES
        ):
            return cls(ids, key, True)
        return cls(
            ids,
            key,
            ids.selectExpr(f"approx_count_distinct({_PAGE.format(key)})").first()[0]
            <= MAX_PAGES,
        )

    def stored(self) -> Self:
        """Return the set with its bitmap, if any, materialized so that it can be reused without rescanning the ids."""
        if not self.is_bitmap:
            return self
        pages, metrics = materialize_with_metrics(
            self._pages(), repeats=expr(f"count_if({_HAS_DUPLICATES}) > 0")
        )
        return replace(self, _stored_pages=pages, _repeats=metrics["repeats"])

    def release(self) -> None:
        """Delete the data materialized by :meth:`stored`. Call this only when the set is no longer needed."""
        if self._stored_pages is not None:
            release(self._stored_pages)

    def among(self, rows: DataFrame) -> Self:
        """Return the intersection with the keys of ``rows``. It never needs more pages than this set."""
        return type(self)(self.inside(rows.select(self.key)), self.key, self.is_bitmap)

    def inside(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        if not self.is_bitmap:
            return rows.join(self.ids, self.key, "left_semi")
        return self.mark(rows, "_inside").filter("_inside").drop("_inside")

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is null or not in the set (anti join)."""
        if not self.is_bitmap:
            return rows.join(self.ids, self.key, "left_anti")
        return self.mark(rows, "_inside").filter("_inside IS NULL").drop("_inside")

    def mark(
        self, rows: DataFrame, name: str, *, skew_of: DataFrame | None = None
    ) -> DataFrame:
        """Add a flag column: true if the key is in the set, else null. See :func:`join_dimension` for ``skew_of``."""
        if not self.is_bitmap:
            return join_dimension(
                rows,
                self.ids.distinct().withColumn(name, lit(True)),
                self.key,
                "left",
                skew_of=skew_of,
            )
        page, word, bit = self._place
        joined_df = rows.join(
            broadcast(self._pages().drop("_rows")), expr(f"{page} = _page"), "left"
        )
        return joined_df.selectExpr(
            "* EXCEPT (_page, _words)",
            f"if((_words[{word}] & {bit}) <> 0, true, NULL) AS {name}",
        )

    def has_repeats(self) -> bool:
        """Return whether the source rows contain duplicate ids."""
        return (
            self._pages().filter(_HAS_DUPLICATES).count() > 0
            if self._repeats is None
            else self._repeats
        )

    @property
    def _place(self) -> list[str]:
        return [template.format(self.key) for template in (_PAGE, _WORD, _BIT)]

    def _pages(self) -> DataFrame:
        if self._stored_pages is not None:
            return self._stored_pages
        page, word, bit = self._place
        words = ", ".join(
            f"bit_or(if({word} = {word_index}, {bit}, 0))"
            for word_index in range(_WORDS_PER_PAGE)
        )
        pages = self.ids.dropna().groupBy(expr(f"{page} AS _page"))
        return pages.agg(expr(f"array({words}) AS _words"), expr("count(*) AS _rows"))
