"""Find all occurrences of overlapping word windows (n-grams) with a compact Aho-Corasick automaton.

An automaton of all 13-word windows would store each word 13 times. However, nine consecutive windows share five words,
their *seed*, and none of them can occur without it. The automaton therefore stores only the seeds, and the candidate
windows around each match are verified by their 64-bit hashes. The cost per match is independent of how many windows
share its seed.
"""

from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise
from typing import NamedTuple, Self

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from ordermill.llm.arrays import (
    get_bytes_and_offsets,
    enumerate_lists,
    find_sorted_indices,
    merge_spans,
)

SEED_WORDS = 5

_SPARK_HASH_SEED = 42
_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


class Passage(NamedTuple):
    """A span of words and its code point offsets in the original text. End offsets are exclusive."""

    first_word: int
    end_word: int
    start: int
    end: int


class SearchResult(NamedTuple):
    n_words: int
    passages: list[Passage]
    item_ids: list[str]


def hash_windows_by_seed(items: DataFrame, window: int) -> DataFrame:
    """Return one row per ``item_id`` and ``seed`` with the ``hashes`` of its windows, given normalised ``words``.

    An item shorter than the window size is treated as a single window that is its own seed.
    """

    def join_words(start: Column, length: int) -> Column:
        return array_join(F.slice("words", start, length), " ")

    seed_length = min(SEED_WORDS, window)
    n_words = size("words")
    seed_offset = window - seed_length
    last_start = greatest(n_words - window + 1, lit(1))

    def build_seed_group(start: Column) -> Column:
        window_starts = sequence(start, least(start + seed_offset, last_start))
        return struct(
            when(n_words < window, join_words(start, window))
            .otherwise(join_words(start + seed_offset, seed_length))
            .alias("seed"),
            transform(
                window_starts, lambda pos: xxhash64(join_words(pos, window))
            ).alias("hashes"),
        )

    seed_groups = transform(
        sequence(lit(1), last_start, lit(seed_offset + 1)), build_seed_group
    )
    return items.filter(n_words > 0).select("item_id", inline(seed_groups)).distinct()


@dataclass(frozen=True, eq=False)
class WindowIndex:
    """Distinct ``seeds`` and their sorted window ``hashes``. ``items`` holds each hash's index into ``item_ids``."""

    window: int
    seeds: list[str]
    hashes: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def of(cls, windows: DataFrame, window: int) -> Self:
        """Collect the output of :func:`hash_windows_by_seed` into an index. The caller must bound its size."""
        table = windows.toArrow()
        hash_lists = table["hashes"].combine_chunks()
        ids = (
            table["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        hashes = hash_lists.flatten().to_numpy().view(np.uint64)
        items = ids.indices.take(pc.list_parent_indices(hash_lists)).to_numpy()
        order = np.argsort(hashes)
        return cls(
            window,
            table["seed"].unique().to_pylist(),
            hashes[order],
            items[order],
            ids.dictionary.to_pylist(),
        )

    def items_with(self, hashes: np.ndarray) -> list[str]:
        """Return the sorted ids of the items that contain any of the given window hashes."""
        starts, ends = (
            np.searchsorted(self.hashes, np.unique(hashes), side)
            for side in ("left", "right")
        )
        parent_indices, offsets = enumerate_lists(ends - starts)
        items = np.unique(self.items[starts[parent_indices] + offsets])
        return sorted({self.item_ids[item] for item in items.tolist()} - {None})


def search(index: Broadcast, texts: pa.Array) -> list[SearchResult]:
    """Search each text for the windows in a broadcast :class:`WindowIndex`."""
    data, offsets = get_bytes_and_offsets(texts)
    return [
        _search(index.value, data[start:end])
        for start, end in pairwise(offsets.tolist())
    ]


@lru_cache(maxsize=1)
def _build_automaton(index: WindowIndex) -> ahocorasick.Automaton:
    """Build an automaton over UTF-8 bytes that maps each seed to its length in words."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for seed in index.seeds:
        automaton.add_word(f" {seed} ".encode().decode("latin-1"), seed.count(" ") + 1)
    automaton.make_automaton()
    return automaton


def _search(index: WindowIndex, text: np.ndarray) -> SearchResult:
    padded = np.frombuffer(
        b" %b " % text.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
    )
    in_word = padded != _SPACE
    normalized = b" " + padded[1:][in_word[1:] | in_word[:-1]].tobytes()
    n_words = normalized.count(b" ") - 1
    seed_matches = (
        _build_automaton(index).iter(normalized.decode("latin-1"))
        if index.seeds
        else ()
    )
    trailing_spaces, lengths = (
        np.fromiter(chain.from_iterable(seed_matches), np.int64).reshape(-1, 2).T
    )
    if not len(lengths):
        return SearchResult(n_words, [], [])

    spaces = np.flatnonzero(np.frombuffer(normalized, np.uint8) == _SPACE)
    starts, ends = _get_candidate_windows(
        np.searchsorted(spaces, trailing_spaces), lengths, index.window, n_words
    )
    excerpts = (
        normalized[start:end]
        for start, end in zip(spaces[starts] + 1, spaces[ends], strict=True)
    )
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(excerpt, _SPARK_HASH_SEED) for excerpt in excerpts),
        np.uint64,
    )
    is_match = find_sorted_indices(index.hashes, hashes) >= 0

    word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2)
    return SearchResult(
        n_words,
        _merge_into_passages(text, word_bounds, starts[is_match], ends[is_match]),
        index.items_with(hashes[is_match]),
    )


def _get_candidate_windows(
    ends: np.ndarray, lengths: np.ndarray, window: int, n_words: int
) -> tuple[np.ndarray, ...]:
    """Return the start and end word indices of each match and of every full window containing a seed match."""
    seed_length = min(SEED_WORDS, window)
    seed_starts = ends[lengths == seed_length] - seed_length
    is_start = np.zeros(n_words, bool)
    for shift in range(window - seed_length + 1):
        is_start[np.maximum(seed_starts - shift, 0)] = True
    starts = np.flatnonzero(is_start[: max(n_words - window + 1, 0)])
    return np.concatenate([ends - lengths, starts]), np.concatenate(
        [ends, starts + window]
    )


def _merge_into_passages(
    text: np.ndarray, word_bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[Passage]:
    """Merge overlapping or adjacent word spans and map them to code point offsets in the original text."""
    _, starts, ends = merge_spans(np.zeros_like(ends), starts, ends)
    offsets = np.stack([word_bounds[starts, 0], word_bounds[ends - 1, 1]])
    offsets -= np.searchsorted(np.flatnonzero(text & 0xC0 == 0x80), offsets)
    return list(map(Passage, starts.tolist(), ends.tolist(), *offsets.tolist()))
