"""Exact token counts for texts of any length, using overlap resynchronization.

Long texts are split into overlapping chunks, which are repartitioned and encoded independently. Tokens near a chunk's
edge may be wrong, so adjacent chunks are spliced within their overlap, at the first token boundary that they share and
that is provably stable (see :mod:`ordermill.llm.encoders`). If an overlap has no such boundary, the text is retried
with a larger overlap. In the worst case it becomes a single chunk, so the count always matches encoding the whole text.
Texts that fit in one chunk are counted map-side, without a shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from ordermill.llm.arrays import (
    sizes_to_offsets,
    get_bytes_and_offsets,
    enumerate_lists,
    copy_byte_ranges,
)
from ordermill.llm.frames import store, store_with_metrics, select_texts
from ordermill.llm.tasks import Columns, map_texts
from ordermill.llm.tokenizer import encoder_for, broadcast_vocabulary
from ordermill.operators.counting import union_all
from ordermill.session import get_shuffle_partitions

OVERLAP_GROWTH_FACTOR = 16
# Minimum distance in bytes from a splice point to a chunk edge, so that both chunks contain the surrounding characters.
EDGE_MARGIN = 8

_TEXT_KEY = ["doc_id", "text_hash", "n_bytes"]
# Duplicate rows are grouped together only if they come from the same input partition, which bounds the group size.
_CHUNK_KEY = ["reader", *_TEXT_KEY]
_CHUNK_SCHEMA = "reader int, doc_id long, text_hash long, n_bytes long, start long"
_COUNT_SCHEMA = "doc_id long, n_bytes long, n_tokens long, n_chunks long"


def count_tokens(
    documents: DataFrame,
    vocabulary_path: str | None = None,
    chunk_bytes: int = 16_384,
    overlap: int = 128,
) -> DataFrame:
    """Count tokens, returning ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks`` for each input row.

    The vocabulary is a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file. No special tokens are added; any that
    appear in a text are counted as that library counts them. Chunks extend ``overlap`` bytes into each adjacent chunk.
    Null and empty texts have zero tokens. Rows with null ids and duplicate rows are counted normally.
    """
    if not EDGE_MARGIN < overlap <= chunk_bytes // 2:
        raise ValueError(
            f"The overlap must be more than {EDGE_MARGIN} bytes and at most half a chunk."
        )
    vocabulary = broadcast_vocabulary(documents.sparkSession, vocabulary_path)

    pending, results = select_texts(documents), []
    while True:
        is_long = octet_length("text") > chunk_bytes + overlap
        results.append(
            map_texts(
                pending.filter(~is_long),
                partial(_count_unchunked, vocabulary),
                _COUNT_SCHEMA,
            )
        )

        long_texts = pending.filter(is_long).withColumns(
            {
                "text_hash": xxhash64("text"),
                "n_bytes": octet_length("text").cast("long"),
            }
        )
        counts = _count_in_chunks(long_texts, vocabulary, chunk_bytes, overlap)
        stored_counts, metrics = store_with_metrics(
            counts, failed=count_if(~col("is_aligned"))
        )
        aligned_counts = stored_counts.filter("is_aligned").withColumn(
            "copy", explode(sequence(lit(1), "copies"))
        )
        results.append(
            aligned_counts.select("doc_id", "n_bytes", "n_tokens", "n_chunks")
        )
        if not metrics["failed"]:
            return union_all(results)

        # Materialize the unaligned texts so that retries do not rescan the corpus.
        failed_keys = stored_counts.filter("NOT is_aligned").select(
            struct(*_TEXT_KEY).alias("failed")
        )
        unaligned_texts = long_texts.join(
            failed_keys, struct(*_TEXT_KEY) == col("failed"), "left_semi"
        )
        pending = store(unaligned_texts.select("doc_id", "text"))
        overlap *= OVERLAP_GROWTH_FACTOR
        chunk_bytes = max(chunk_bytes, 4 * overlap)


def _count_unchunked(vocabulary: Broadcast, texts: pa.RecordBatch) -> Iterator[Columns]:
    _, token_offsets = encoder_for(vocabulary.value).encode(texts["text"])
    yield {
        "doc_id": texts["doc_id"],
        "n_bytes": np.diff(get_bytes_and_offsets(texts["text"])[1]),
        "n_tokens": np.diff(token_offsets),
        "n_chunks": np.ones(len(texts), np.int64),
    }


def _count_in_chunks(
    texts: DataFrame, vocabulary: Broadcast, chunk_bytes: int, overlap: int
) -> DataFrame:
    with_partition_id = texts.withColumn("reader", spark_partition_id())
    chunks = map_texts(
        with_partition_id,
        partial(_split_into_chunks, chunk_bytes, overlap),
        f"{_CHUNK_SCHEMA}, text string",
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(texts.sparkSession), *_CHUNK_KEY, "start"
    )
    schema = f"{_CHUNK_SCHEMA}, covered long, n_tokens long"
    return _merge_chunk_counts(
        map_texts(
            repartitioned,
            partial(_encode_chunks, vocabulary, chunk_bytes, overlap),
            schema,
        )
    )


def _split_into_chunks(
    chunk_bytes: int, overlap: int, texts: pa.RecordBatch
) -> Iterator[Columns]:
    data, text_offsets = get_bytes_and_offsets(texts["text"])
    doc_idx, chunk_idx = enumerate_lists(
        -(-(np.diff(text_offsets) - overlap) // chunk_bytes)
    )
    boundaries = text_offsets[doc_idx] + chunk_idx * chunk_bytes
    starts = _align_to_char_starts(
        data, np.maximum(boundaries - overlap, text_offsets[doc_idx])
    )
    ends = _align_to_char_starts(
        data, np.minimum(boundaries + chunk_bytes + overlap, text_offsets[doc_idx + 1])
    )
    chunks = copy_byte_ranges(data, starts, ends - starts).cast(pa.string())
    yield {
        **{key: texts[key].take(doc_idx) for key in _CHUNK_KEY},
        "start": starts - text_offsets[doc_idx],
        "text": chunks,
    }


def _align_to_char_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    for _ in range(3):
        offsets = offsets - (
            (offsets < len(data)) & (data.take(offsets, mode="clip") & 0xC0 == 0x80)
        )
    return offsets


def _encode_chunks(
    vocabulary: Broadcast, chunk_bytes: int, overlap: int, chunks: pa.RecordBatch
) -> Iterator[Columns]:
    """Count the bytes and tokens between each chunk's two splice points. ``covered`` is null if either is missing."""
    _, chunk_offsets = get_bytes_and_offsets(chunks["text"])
    _, stable_offsets, cumulative_tokens = encoder_for(
        vocabulary.value
    ).encode_with_offsets(chunks["text"])
    edge_idx = np.searchsorted(stable_offsets, chunk_offsets)

    starts = chunks["start"].to_numpy()
    text_sizes = chunks["n_bytes"].to_numpy()
    left_boundaries = -(-starts // chunk_bytes) * chunk_bytes

    def find_splice_points(
        boundaries: np.ndarray, is_text_edge: np.ndarray, text_edge_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        midpoints = chunk_offsets[:-1] + boundaries - starts
        candidate_idx = np.minimum(
            np.searchsorted(stable_offsets, midpoints - overlap + EDGE_MARGIN),
            len(stable_offsets) - 1,
        )
        is_in_overlap = (
            np.abs(stable_offsets[candidate_idx] - midpoints) <= overlap - EDGE_MARGIN
        )
        return (
            np.where(is_text_edge, text_edge_idx, candidate_idx),
            is_text_edge | is_in_overlap,
        )

    start_idx, has_start = find_splice_points(
        left_boundaries, starts == 0, edge_idx[:-1]
    )
    end_idx, has_end = find_splice_points(
        left_boundaries + chunk_bytes,
        starts + np.diff(chunk_offsets) == text_sizes,
        edge_idx[1:],
    )
    yield {
        **{key: chunks[key] for key in (*_CHUNK_KEY, "start")},
        "covered": pa.array(
            stable_offsets[end_idx] - stable_offsets[start_idx],
            mask=~(has_start & has_end),
        ),
        "n_tokens": cumulative_tokens[end_idx] - cumulative_tokens[start_idx],
    }


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum chunk counts per text. A text is aligned if its chunks all have splice points and cover it exactly once."""
    copies_expr = "count_if(start = 0)"
    return chunks.groupBy(*_CHUNK_KEY).agg(
        expr(f"{copies_expr} AS copies"),
        expr(f"sum(n_tokens) div {copies_expr} AS n_tokens"),
        expr(f"count(*) div {copies_expr} AS n_chunks"),
        expr(
            f"count(covered) = count(*) AND sum(covered) = n_bytes * {copies_expr} AS is_aligned"
        ),
    )
