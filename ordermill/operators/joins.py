"""Many-to-one joins that handle key skew on the fact side."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cache
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, xxhash64

from ordermill.session import get_shuffle_partitions

# A key is hot if its row count exceeds the average shuffle partition size divided by this number.
SPLITS_PER_PARTITION = 4
MAX_HOT_KEYS = 5_000
SAMPLE_FRACTION = 0.01

_SALT_COL = "_salt"


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join facts to a dimension that has one row, or a small bounded number of rows, per key.

    A dimension within the session's broadcast threshold is left to Spark to broadcast. A larger one uses a shuffle
    join with the hot keys salted. Detecting hot keys takes an extra scan of the join key; if the facts are expensive
    to compute, pass a cheaper DataFrame with the same hot keys as ``skew_of``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension):
        return facts.join(dimension, keys, how)
    salted_join = SaltedJoin.for_hot_keys(facts if skew_of is None else skew_of, keys)
    return salted_join.join(salted_join.spread(facts), dimension, how)


@contextmanager
def repeated_lookup(
    facts: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner joins materialized facts to a dimension like :func:`join_dimension`, for loops.

    If the facts need a shuffle, they are repartitioned once and cached until the context exits. Partitions lost to
    an executor failure are recomputed from the materialized facts.
    """
    with ExitStack() as cleanup:

        @cache
        def get_partitioned_facts() -> tuple[SaltedJoin, DataFrame]:
            salted_join = SaltedJoin.for_hot_keys(facts, [key])
            salted_facts = salted_join.spread(facts).repartition(
                get_shuffle_partitions(facts.sparkSession), *salted_join.join_keys
            )
            cached_facts = salted_facts.sortWithinPartitions(
                *salted_join.join_keys
            ).persist()
            cleanup.callback(cached_facts.unpersist)
            return salted_join, cached_facts

        def join(dimension: DataFrame) -> DataFrame:
            if fits_broadcast(dimension):
                return facts.join(dimension, key)
            salted_join, cached_facts = get_partitioned_facts()
            return salted_join.join(cached_facts, dimension, "inner")

        yield join


def prune_dimension(dimension: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Prune a large dimension for a batch of facts, keeping at least the rows that the facts reference.

    Ids mostly increase over time, so a range filter lets the scan skip old files. If the fact keys can be broadcast,
    a semi join prunes further and avoids shuffling the dimension.
    """
    fact_keys = facts.select(key)
    in_range = dimension.filter(
        col(key).between(*fact_keys.agg(F.min(key), F.max(key)).first())
    )
    return (
        in_range.join(fact_keys, key, "left_semi")
        if fits_broadcast(fact_keys)
        else in_range
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate of a frame is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@dataclass(frozen=True)
class SaltedJoin:
    """A join that spreads the fact rows of hot keys across partitions and replicates their dimension rows to each.

    ``ways`` maps a hot key's hash to its number of salt values. It affects only partitioning, never the result.
    """

    keys: Sequence[str]
    ways: Mapping[int, int]

    @classmethod
    def for_hot_keys(cls, facts: DataFrame, keys: Sequence[str]) -> Self:
        """Detect hot keys in a sample and give each a number of salt values proportional to its frequency."""
        num_splits = SPLITS_PER_PARTITION * get_shuffle_partitions(facts.sparkSession)
        counts = (
            facts.select(xxhash64(*keys).alias("key"))
            .sample(SAMPLE_FRACTION, seed=0)
            .groupBy("key")
            .count()
        )
        share = col("count") / counts.select(F.sum("count")).scalar()
        hot_keys = counts.filter(share > 1 / min(num_splits, MAX_HOT_KEYS)).select(
            "key", ceil(share * num_splits).alias("ways")
        )
        return cls(keys, dict(sorted(hot_keys.collect(), key=lambda row: -row.ways)))

    @property
    def join_keys(self) -> list[str]:
        return [*self.keys, _SALT_COL] if self.ways else list(self.keys)

    def spread(self, facts: DataFrame) -> DataFrame:
        """Salt the facts by hashing their values and partition id, which spreads out even duplicate rows.

        The salt is deterministic across task retries.
        """
        # Floating-point sums may differ in their last digits between task attempts, and maps cannot be hashed.
        stable_cols = [
            f"`{name}`"
            for name, dtype in facts.dtypes
            if not re.search("double|float|map<", dtype)
        ]
        hash_expr = f"hash({', '.join(['spark_partition_id()', *stable_cols])})"
        return self._with_salt(facts, f"pmod({hash_expr}, {self._ways_sql})")

    def join(
        self, salted_facts: DataFrame, dimension: DataFrame, how: str
    ) -> DataFrame:
        replicated_dimension = self._with_salt(
            dimension, f"explode(sequence(0, {self._ways_sql} - 1))"
        )
        return salted_facts.join(replicated_dimension, self.join_keys, how).drop(
            _SALT_COL
        )

    @property
    def _ways_sql(self) -> str:
        key_hash = f"xxhash64({', '.join(self.keys)})"
        entries = ", ".join(
            f"{hot_key_hash}, {num_salts}"
            for hot_key_hash, num_salts in self.ways.items()
        )
        return f"if({key_hash} IN ({', '.join(map(str, self.ways))}), map({entries})[{key_hash}], 1)"

    def _with_salt(self, df: DataFrame, salt_expr: str) -> DataFrame:
        return df.selectExpr("*", f"{salt_expr} AS {_SALT_COL}") if self.ways else df
