"""Detect benchmark questions and answers in a corpus using an Aho-Corasick automaton.

Texts are normalized by lowercasing A-Z and collapsing each run of non-alphanumeric ASCII characters into one space.
The benchmark is compiled into one automaton (see :mod:`ordermill.llm.window_search`), which scans each document once.
Matches are mapped back to word and character offsets in the original text.
"""

import math
import string
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    translate,
    xxhash64,
)

from ordermill.llm.arrays import enumerate_lists, list_array, find_run_offsets
from ordermill.llm.frames import (
    spread,
    store,
    store_with_metrics,
    select_texts,
    sanitize_text,
)
from ordermill.llm.tasks import Columns, map_batches, map_texts, make_text_udf
from ordermill.llm.window_search import (
    SearchResult,
    Passage,
    WindowIndex,
    search,
    hash_windows_by_seed,
)
from ordermill.operators.counting import union_all
from ordermill.operators.materialize import release

WINDOW_WORDS = 13
MIN_PERCENT = 5

# An automaton uses about 40 bytes of memory per seed byte. This limit fits about 5 MB of benchmark text.
MAX_AUTOMATON_BYTES = 4_000_000

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_PASSAGES_TYPE = (
    f"array<struct<{', '.join(f'{name}: long' for name in Passage._fields)}>>"
)
_MATCH_SCHEMA = f"n_words long, passages {_PASSAGES_TYPE}, item_ids array<string>"
_DOCUMENT_MATCH_SCHEMA = f"doc_id long, text_hash long, {_MATCH_SCHEMA}"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    min_percent: int = MIN_PERCENT,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Match each document against the ``fields`` (e.g. question and answer) of benchmark items keyed by ``item_id``.

    A window is ``window`` consecutive words of a field, or the whole field if it is shorter. Returns ``doc_id``,
    ``n_words``, the ``passages`` covered by matching windows (word and code point offsets, end-exclusive), the sorted
    ``item_ids`` as strings, the number of matched words (``n_hit``), and whether those make up at least
    ``min_percent`` of the document's words (``contaminated``).

    A null text or field has no words. Items with a null ID are matched but omitted from ``item_ids``. Rows are
    deduplicated by ID and text, treating a null ID as a regular value. A benchmark that needs more than
    ``max_automaton_bytes`` is sharded across several automata, with one scan each; the result is the same.
    """
    windows_df, num_automata = _materialize_windows(
        benchmark, fields, window, max_automaton_bytes
    )
    findings = _merge_scans(
        _scan_documents(documents, windows_df, window, num_automata)
    ).drop("text_hash")
    return findings.withColumn(
        "n_hit", _count_matched_words(col("passages"))
    ).withColumn(
        "contaminated", _is_contaminated(col("n_hit"), col("n_words"), min_percent)
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    min_percent: int = MIN_PERCENT,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, preserving all columns.

    Each row is evaluated on its own text, so a clean row is kept even if it shares an ID (including null) with a
    contaminated one. With one automaton, rows are filtered during the scan. With several, the merged results are
    applied with an anti join.
    """
    spark = documents.sparkSession
    windows_df, num_automata = _materialize_windows(
        benchmark, fields, window, max_automaton_bytes
    )
    if num_automata == 1:
        index = spark.sparkContext.broadcast(WindowIndex.of(windows_df, window))
        release(windows_df)
        result = make_text_udf(spark, partial(search, index), _MATCH_SCHEMA)("text")
        is_clean = ~_is_contaminated(
            _count_matched_words(result["passages"]), result["n_words"], min_percent
        )
        return spread(documents).filter(is_clean)

    matched_df = _merge_scans(
        _scan_documents(documents, windows_df, window, num_automata).filter(
            "size(passages) > 0"
        )
    )
    contaminated_df = matched_df.filter(
        _is_contaminated(
            _count_matched_words(col("passages")), col("n_words"), min_percent
        )
    )
    drop_keys_df = store(contaminated_df.select("doc_id", "text_hash"))
    same_id = documents["doc_id"].eqNullSafe(drop_keys_df["doc_id"])
    return documents.join(
        drop_keys_df,
        same_id & (xxhash64(sanitize_text()) == drop_keys_df["text_hash"]),
        "left_anti",
    )


def _count_matched_words(passages: Column) -> Column:
    return aggregate(
        passages,
        lit(0).cast("long"),
        lambda acc, x: acc + x["end_word"] - x["first_word"],
    )


def _is_contaminated(
    num_matched: Column, num_words: Column, min_percent: int
) -> Column:
    return (num_matched > 0) & (100 * num_matched >= min_percent * num_words)


def _materialize_windows(
    benchmark: DataFrame, fields: Sequence[str], window: int, max_bytes: int
) -> tuple[DataFrame, int]:
    """Materialize :func:`hash_windows_by_seed` for all fields and return it with the number of automata required."""

    def extract_words(field: str) -> Column:
        lowercased = translate(
            sanitize_text(field), string.ascii_uppercase, string.ascii_lowercase
        )
        return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)

    items_df = benchmark.select(
        col("item_id").cast("string"),
        explode(array(*map(extract_words, fields))).alias("words"),
    )
    total_size = F.sum(octet_length("seed") + size("hashes"))
    windows_df, metrics = store_with_metrics(
        hash_windows_by_seed(items_df, window), size=total_size
    )
    return windows_df, max(1, math.ceil(metrics["size"] / max_bytes))


def _scan_documents(
    documents: DataFrame, windows_df: DataFrame, window: int, num_automata: int
) -> DataFrame:
    """Return each automaton's matches for each row, with a ``text_hash`` to distinguish texts that share an ID."""
    texts_df = select_texts(documents).withColumn("text_hash", xxhash64("text"))
    scans = []
    for shard_id in range(num_automata):
        shard_df = windows_df.filter(
            pmod(xxhash64("seed", "item_id"), lit(num_automata)) == shard_id
        )
        index = documents.sparkSession.sparkContext.broadcast(
            WindowIndex.of(shard_df, window)
        )
        scans.append(
            store(map_texts(texts_df, partial(_scan, index), _DOCUMENT_MATCH_SCHEMA))
        )
        index.destroy()
    release(windows_df)
    return union_all(scans)


def _scan(index: Broadcast, documents: pa.RecordBatch) -> Iterator[Columns]:
    match_columns = dict(
        zip(
            SearchResult._fields,
            zip(*search(index, documents["text"]), strict=True),
            strict=True,
        )
    )
    yield {
        "doc_id": documents["doc_id"],
        "text_hash": documents["text_hash"],
        **match_columns,
    }


def _merge_scans(scans_df: DataFrame) -> DataFrame:
    grouped_df = scans_df.groupBy("doc_id", "text_hash", "n_words").agg(
        flatten(collect_set("passages")).alias("passages"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    return map_batches(
        grouped_df, partial(map, _merge_passages), _DOCUMENT_MATCH_SCHEMA
    )


def _merge_passages(findings: pa.RecordBatch) -> Columns:
    """Merge overlapping or adjacent passages found by different automata."""
    row_indices, _ = enumerate_lists(findings["passages"].value_lengths().to_numpy())
    columns = findings["passages"].flatten().flatten()
    word_starts, word_ends, char_starts, char_ends = (
        np.sort(row_indices << 32 | column.to_numpy()) for column in columns
    )
    run_offsets = find_run_offsets(np.cumsum(word_starts > np.roll(word_ends, 1)))
    first = run_offsets[:-1]
    last = run_offsets[1:] - 1
    fields = [
        packed & 0xFFFFFFFF
        for packed in (
            word_starts[first],
            word_ends[last],
            char_starts[first],
            char_ends[last],
        )
    ]
    counts = np.bincount(row_indices[first], minlength=len(findings))
    passages = list_array(pa.StructArray.from_arrays(fields, Passage._fields), counts)
    return {
        **{name: findings[name] for name in findings.column_names},
        "passages": passages,
    }
