"""Upserts on plain DataFrames."""

from collections.abc import Callable
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct

from ordermill.operators.counting import union_all
from ordermill.operators.id_sets import IdSet
from ordermill.operators.joins import fits_broadcast

OUTCOMES = ("inserted", "updated", "unchanged", "kept")


class MergeIds(NamedTuple):
    """The IDs of the incoming rows (``named``) and the subset that already exists in the stored table (``known``)."""

    named: IdSet
    known: IdSet

    @classmethod
    def of(cls, stored: DataFrame, incoming_ids: IdSet) -> Self:
        incoming_ids = incoming_ids.stored()
        return cls(incoming_ids, incoming_ids.among(stored).stored())

    def release(self) -> None:
        self.named.release()
        self.known.release()


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    key: str,
    *,
    compare: bool = True,
    regroup: Callable[[DataFrame], DataFrame] = lambda df: df,
    ids: MergeIds | None = None,
) -> DataFrame:
    """Upsert ``incoming`` into ``stored``, replacing matched rows in full, and add an ``outcome`` column.

    The key must be unique and non-null on both sides, which also rules out skew. Row comparison is null-safe and
    treats NaN as equal to NaN. If the keys can be broadcast, as rows or as bitmaps, untouched rows are not shuffled.
    With ``compare=False`` and bitmap keys, matched rows also skip the shuffle and are all marked as updated.
    ``regroup`` is applied to the rows that were shuffled.
    Pass ``ids`` to avoid rescanning the keys. IDs computed for two tables remain valid if both tables are filtered
    to the same keys.
    """
    incoming_ids, matched_ids = ids or MergeIds.of(stored, IdSet.of(incoming, key))
    untouched_df = incoming_ids.outside(stored).withColumn("outcome", lit("kept"))
    if not incoming_ids.is_bitmap and not fits_broadcast(incoming_ids.ids):
        return regroup(_join_and_classify(stored, incoming, key))
    if not incoming_ids.is_bitmap:
        return regroup(
            _join_and_classify(incoming_ids.inside(stored), incoming, key)
        ).unionByName(untouched_df)

    flagged_df = matched_ids.mark(incoming.select(*stored.columns), "outcome")
    classified_df = flagged_df.withColumn(
        "outcome", expr("if(outcome, 'updated', 'inserted')")
    )
    if compare or incoming_ids.has_repeats() or matched_ids.has_repeats():
        matched_df = regroup(
            _join_and_classify(
                incoming_ids.inside(stored), matched_ids.inside(incoming), key
            )
        )
        return union_all(
            [matched_df, classified_df.filter("outcome = 'inserted'"), untouched_df]
        )
    return classified_df.unionByName(untouched_df)


def _join_and_classify(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    values = struct(*(column for column in stored.columns if column != key))
    joined_df = stored.select(key, values.alias("old")).join(
        incoming.select(key, values.alias("new")), key, "full"
    )
    return joined_df.selectExpr(
        key,
        "coalesce(new, old) AS merged",
        """CASE WHEN old IS NULL THEN 'inserted'
                WHEN new IS NULL THEN 'kept'
                WHEN new <=> old THEN 'unchanged'
                ELSE 'updated' END AS outcome""",
    ).select(key, "merged.*", "outcome")
