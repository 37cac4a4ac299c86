"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams in rank order. Each text is assigned the language whose profile
has the smallest out-of-place distance from its own. N-grams are one to three characters long and are extracted after
lowercasing the text and collapsing each run of non-letters to a single space.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from ordermill.llm.arrays import (
    as_list,
    code_points,
    find_sorted_indices,
    find_run_offsets,
)
from ordermill.llm.frames import spread, store, sanitize_text
from ordermill.llm.tasks import Columns, TextFunction, map_texts, make_text_udf
from ordermill.operators.materialize import release
from ordermill.operators.selection import select_rows_at_positions

UNDETERMINED = "und"
PROFILE_SIZE = 900
TEXT_PROFILE_SIZE = 300
MAX_LANGUAGES = 500
CHARACTERS_PER_BATCH = 1 << 19

# Bits per code point when packing an n-gram into a single integer.
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
# Per-process cache mapping each code point seen so far to its lowercase letter, or to a space for non-letters.
_letter_cache = np.zeros(0x110000, np.int32)

Profiles = Mapping[str, Sequence[str]]


def learn_profiles(documents: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """Return the most frequent n-grams for each ``lang``, breaking ties by shorter length, then code point order.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time. Raises
    ``ValueError`` if the result exceeds the size of ``MAX_LANGUAGES`` full profiles.
    """
    labelled = spread(
        documents.filter("lang IS NOT NULL").select(
            "lang", sanitize_text().alias("text")
        )
    )
    counts = map_texts(
        labelled, _count_ngrams_by_language, "lang string, gram long, count long"
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "gram"))
    ranked = (
        counts.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", rank)
    )
    top_ngrams = (
        ranked.filter(col("rank") <= size)
        .select("lang", "rank", "gram")
        .limit(MAX_LANGUAGES * size + 1)
        .collect()
    )
    if len(top_ngrams) > MAX_LANGUAGES * size:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    profiles = {}
    for language, _, gram in sorted(top_ngrams):
        profiles.setdefault(language, []).append(_decode_ngram(gram))
    return profiles


def make_language_identifier(
    spark: SparkSession, profiles: Profiles, size: int = TEXT_PROFILE_SIZE
) -> TextFunction:
    """Create a UDF that maps a text column to a struct of ``lang`` and ``score``.

    The score is 1 if the text's ``size`` most frequent n-grams have the same ranks as in the language's profile, and 0
    if none appear in it. Ties are broken alphabetically by language. The result is ``und`` with a score of 0 if the
    text is null or has no letters, or if there are no profiles.
    """
    ranks = spark.sparkContext.broadcast(_NgramRankTable(profiles, size))
    return make_text_udf(
        spark,
        partial(_identify_languages, ranks),
        "struct<lang: string, score: double>",
    )


def median_scores(
    documents: DataFrame, identify_language: TextFunction
) -> dict[str, float]:
    """Compute the exact median score for each ``lang`` without loading all of a language's scores into one task.

    Texts that score 0, such as those with no letters, are excluded.
    """
    labelled = spread(
        documents.filter("lang IS NOT NULL").select("doc_id", "lang", "text")
    )
    scores = store(
        labelled.select(
            "doc_id", "lang", identify_language("text")["score"].alias("score")
        )
    )
    median_positions = ["(group_size + 1) div 2", "group_size div 2 + 1"]
    median_rows = select_rows_at_positions(
        scores.filter("score > 0"), ["lang"], ["score", "doc_id"], median_positions
    )
    medians = dict(median_rows.groupBy("lang").avg("score").collect())
    release(scores)
    return medians


class _NgramRankTable:
    """Lookup table of n-gram ranks per language profile. The last row is for out-of-vocabulary n-grams."""

    def __init__(self, profiles: Profiles, text_size: int):
        self.languages = sorted(profiles)
        self.text_size = text_size
        self.penalty = max([text_size, *map(len, profiles.values())])
        encoded = [
            np.array(list(map(_encode_ngram, profiles[language])), np.int64)
            for language in self.languages
        ]
        self.grams = np.unique(np.concatenate([np.empty(0, np.int64), *encoded]))
        self.ranks = np.full(
            (len(self.grams) + 1, len(encoded)),
            2 * self.penalty,
            np.min_scalar_type(2 * self.penalty),
        )
        for column, ngrams in enumerate(encoded):
            self.ranks[find_sorted_indices(self.grams, ngrams), column] = np.arange(
                len(ngrams)
            )

    def nearest(self, text: str) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(_normalize_letters(text))
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        top_ngrams = ngrams[
            np.sort(np.arange(len(ngrams)) - (counts << 32))[: self.text_size]
            & 0xFFFFFFFF
        ]
        rank_diffs = np.abs(
            self.ranks[find_sorted_indices(self.grams, top_ngrams)].T
            - np.arange(len(top_ngrams))
        )
        distances = np.minimum(rank_diffs, self.penalty).sum(axis=1)
        best_index = distances.argmin()
        return self.languages[best_index], 1 - distances[best_index] / (
            self.penalty * len(top_ngrams)
        )


def _identify_languages(ranks: Broadcast, texts: pa.Array) -> list[tuple[str, float]]:
    return list(map(ranks.value.nearest, as_list(texts)))


def _count_ngrams_by_language(documents: pa.RecordBatch) -> Iterator[Columns]:
    for language in documents["lang"].unique():
        texts = as_list(documents["text"].filter(pc.equal(documents["lang"], language)))
        # Concatenated texts are separated by two spaces, so no n-gram crosses a document boundary.
        ngrams, counts = _count_ngrams(
            np.concatenate(list(map(_normalize_letters, texts)))
        )
        yield {
            "lang": pa.repeat(language, len(ngrams)),
            "gram": ngrams,
            "count": counts,
        }


def _normalize_letters(text: str) -> np.ndarray:
    """Return the text's lowercased letters as code points, with a single space before, between and after words."""
    codes = code_points(f" {text} ")
    letters = _letter_cache.take(codes)
    if not letters.all():
        for character in map(chr, np.unique(codes[letters == 0]).tolist()):
            _letter_cache[ord(character)] = (
                ord(character.lower()[0]) if character.isalpha() else _SPACE
            )
        letters = _letter_cache.take(codes)
    keep_mask = letters != _SPACE
    keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
    keep_mask[0] = True
    return letters[keep_mask]


def _count_ngrams(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct n-grams and their counts, excluding the space unigram and any with consecutive spaces.

    Only trigrams are counted directly. Bigram and unigram counts are derived by summing over shared prefixes.
    """
    trigrams = counts = np.empty(0, np.int64)
    for start in range(0, len(letters) - 1, CHARACTERS_PER_BATCH):
        chunk = np.append(
            letters[start : start + CHARACTERS_PER_BATCH + 2], _SPACE
        ).astype(np.int64)
        chunk_trigrams = np.sort(
            (
                (chunk[:-2] << _CODE_POINT_BITS | chunk[1:-1]) << _CODE_POINT_BITS
                | chunk[2:]
            )[:CHARACTERS_PER_BATCH]
        )
        offsets = find_run_offsets(chunk_trigrams)
        trigrams = np.append(trigrams, chunk_trigrams[offsets[:-1]])
        counts = np.append(counts, offsets[1:] - offsets[:-1])
        if start:
            order = np.argsort(trigrams, kind="stable")
            trigrams, counts = _sum_runs(trigrams[order], counts[order])

    bigrams, bigram_counts = _sum_runs(trigrams >> _CODE_POINT_BITS, counts)
    unigrams, unigram_counts = _sum_runs(bigrams >> _CODE_POINT_BITS, bigram_counts)
    ngrams = np.concatenate([unigrams, bigrams, trigrams])
    double_space = _SPACE << _CODE_POINT_BITS | _SPACE
    is_valid = (
        (ngrams != _SPACE)
        & (ngrams >> _CODE_POINT_BITS != double_space)
        & (ngrams & (1 << 2 * _CODE_POINT_BITS) - 1 != double_space)
    )
    return (
        ngrams[is_valid],
        np.concatenate([unigram_counts, bigram_counts, counts])[is_valid],
    )


def _sum_runs(
    sorted_keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = find_run_offsets(sorted_keys)[:-1]
    return sorted_keys[starts], np.add.reduceat(counts, starts)


def _decode_ngram(gram: int) -> str:
    return (
        _decode_ngram(gram >> _CODE_POINT_BITS) + chr(gram % (1 << _CODE_POINT_BITS))
        if gram
        else ""
    )


def _encode_ngram(gram: str) -> int:
    return _encode_ngram(gram[:-1]) << _CODE_POINT_BITS | ord(gram[-1]) if gram else 0
