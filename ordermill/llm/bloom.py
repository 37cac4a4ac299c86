"""Bloom filter cascades (Larisch et al., "CRLite", 2017), built and queried using only DataFrame functions.

The first filter contains the listed keys. The second contains the first filter's false positives among the rest of the
universe, the third contains the second's false positives among the listed keys, and so on until a filter has none.
Membership tests are then exact for any key in the universe. The size is linear in the number of listed keys and
logarithmic in the size of the universe.
"""

import json
import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    count,
    count_if,
    explode,
    expr,
    forall,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    transform,
    xxhash64,
)

from ordermill.llm.frames import store_with_metrics
from ordermill.operators.materialize import release

MAX_ERROR_RATE = 1 / 32
# 32 MB, which is enough for about ten million listed keys.
MAX_BITS = 1 << 28


class FilterTooLargeError(ValueError):
    """Raised when the filter for a key list is too large to send with every task."""


@dataclass(frozen=True)
class BloomFilter:
    seed: int
    hashes: int
    words: list[int]

    @classmethod
    def of(cls, keys: DataFrame, seed: int, num_hashes: int, num_bits: int) -> Self:
        """Build a filter from the ``key`` column. Only the aggregated 64-bit words are collected to the driver."""
        bloom = cls(seed, num_hashes, [0] * math.ceil(num_bits / 64))
        positions_df = keys.select(
            explode(transform(bloom._draws, lambda i: bloom._place(col("key"), i)))
        )
        words_df = (
            positions_df.toDF("place")
            .groupBy(expr("place div 64"))
            .agg(expr("bit_or(1L << int(place % 64))"))
        )
        for word_index, word in words_df.collect():
            bloom.words[word_index] = word
        return bloom

    def might_contain(self, key: Column) -> Column:
        words = from_json(lit(json.dumps(self.words)), "array<long>")

        def is_bit_set(hash_index: Column) -> Column:
            position = self._place(key, hash_index)
            return bit_get(get(words, shiftright(position, 6)), position % 64) == 1

        return forall(self._draws, is_bit_set)

    @property
    def _draws(self) -> Column:
        return sequence(lit(1), lit(self.hashes))

    def _place(self, key: Column, hash_index: Column) -> Column:
        return pmod(
            xxhash64(lit(self.seed), hash_index, key), lit(64 * len(self.words))
        ).cast("int")


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(
        cls, listed: DataFrame, universe: DataFrame, max_bits: int = MAX_BITS
    ) -> Self:
        """Build a cascade from the ``key`` columns of ``listed`` and ``universe`` (all keys that will be queried).

        Keys are deduplicated. The cascade is sent with every task, so :class:`FilterTooLargeError` is raised if it
        needs more than ``max_bits``.
        """
        flagged_df = listed.select("key", lit(True).alias("is_listed")).union(
            universe.select("key", lit(False))
        )
        keys, counts = store_with_metrics(
            flagged_df.groupBy("key").agg(F.max("is_listed").alias("is_listed")),
            listed=count_if("is_listed"),
            others=count_if(~col("is_listed")),
        )
        included_df = keys.filter("is_listed")
        excluded_df = keys.filter("NOT is_listed")
        num_included = counts["listed"]
        num_excluded = counts["others"]

        levels = []
        while num_included:
            num_hashes = math.ceil(
                -math.log2(min(MAX_ERROR_RATE, num_included / max(num_excluded, 1)))
            )
            num_bits = math.ceil(num_included * num_hashes / math.log(2))
            if num_bits + sum(64 * len(level.words) for level in levels) > max_bits:
                release(keys, included_df, excluded_df)
                raise FilterTooLargeError(
                    f"{counts['listed']} keys need more than {max_bits} bits."
                )
            levels.append(
                BloomFilter.of(included_df, len(levels), num_hashes, num_bits)
            )
            false_positives_df, metrics = store_with_metrics(
                excluded_df.filter(levels[-1].might_contain(col("key"))),
                keys=count("*"),
            )
            release(excluded_df)
            included_df, excluded_df, num_included, num_excluded = (
                false_positives_df,
                included_df,
                metrics["keys"],
                num_included,
            )
        release(keys, included_df, excluded_df)
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Return whether a key is listed. Keys outside the universe may produce false positives."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return is_member
