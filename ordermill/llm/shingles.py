"""Convert documents to sets of word shingles, ordered by ascending corpus frequency for prefix filtering.

Shingles are compared by 64-bit hash. A shingle unique to one document cannot appear in any intersection, so it counts
towards that document's set size and is then dropped. Every other shingle is encoded as a *token*: an integer whose high
bits hold the order of magnitude of its frequency, so that tokens sort from rare to frequent.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, inline

from ordermill.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    enumerate_lists,
    find_sorted_indices,
    hash_strings,
    list_array,
    mix64,
    find_run_offsets,
    split_words,
)
from ordermill.llm.buckets import (
    BLOCK_SCHEMA,
    KEY_STATS_SCHEMA,
    Buckets,
    LoadEstimate,
    compute_key_stats,
)
from ordermill.llm.frames import store, store_with_metrics, select_texts
from ordermill.llm.tasks import Columns, map_texts

POSTINGS_PER_BUCKET = 1_000_000
POSTING_SCHEMA = pa.schema(
    {"token": pa.uint64(), "doc_id": pa.int64(), "size": pa.int32()}
)

# Token layout, from high to low bits: bit length of the frequency, bucket, sequence number within the bucket.
MAGNITUDE_SHIFT = 56
BUCKET_SHIFT = 28


def build_shingle_sets(
    documents: DataFrame, words: int, min_shared_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return two materialized DataFrames: each row's ``doc_id`` and ``size``, and the sets with enough shared shingles.

    Each set has a ``doc_id``, its full ``size``, sorted ``tokens``, and a ``digest`` that matches only for equal sets.
    """
    texts = select_texts(documents)
    batch_stats = map_texts(
        texts,
        partial(_compute_shingle_stats, words),
        f"{KEY_STATS_SCHEMA}, doc_id array<long>, size array<long>",
    )
    key_stats, metrics = store_with_metrics(batch_stats, postings=F.sum("load"))
    load = LoadEstimate.of(key_stats, metrics["postings"], POSTINGS_PER_BUCKET)

    by_shingle = Buckets(
        load.buckets, POSTING_SCHEMA, partial(_salt_hot_shingles, load.hot_keys)
    )
    by_document = Buckets(
        load.buckets,
        POSTING_SCHEMA,
        lambda postings: mix64(postings["doc_id"].to_numpy()),
    )
    shared_postings = by_shingle.apply_to_texts(
        texts.filter("doc_id IS NOT NULL"),
        lambda batch: [_build_postings(words, batch)],
        lambda bucket_id, postings: [
            by_document.deal(_tokenize_shared_shingles(load, bucket_id, postings))
        ],
        BLOCK_SCHEMA,
    )
    schema = "doc_id long, size long, tokens array<long>, digest binary"
    shingle_sets = by_document.apply(
        shared_postings,
        lambda _, postings: [_postings_to_sets(min_shared_percent, postings)],
        schema,
    )
    return key_stats.select(inline(arrays_zip("doc_id", "size"))), store(shingle_sets)


def _hash_shingles(words: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingle hashes, and the number of hashes per text."""
    vocabulary, word_ids, word_counts = split_words(pc.ascii_lower(texts))
    padded_offsets = sizes_to_offsets(word_counts + words - 1)
    doc_idx, positions = enumerate_lists(word_counts)
    padded_positions = padded_offsets[doc_idx] + positions
    padded_hashes = np.zeros(padded_offsets[-1] + words, np.uint64)
    padded_hashes[padded_positions] = hash_strings(vocabulary)[word_ids]

    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(words):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
    shingle_counts = np.minimum(word_counts, np.maximum(word_counts - words + 1, 1))
    is_start = positions < shingle_counts[doc_idx]
    hashes = rolling_hashes[padded_positions[is_start]]
    doc_idx = doc_idx[is_start]

    for start, end in pairwise(sizes_to_offsets(shingle_counts).tolist()):
        hashes[start:end].sort()
    distinct_idx = find_run_offsets(doc_idx, hashes)[:-1]
    return hashes[distinct_idx], np.bincount(
        doc_idx[distinct_idx], minlength=len(texts)
    )


def _compute_shingle_stats(words: int, documents: pa.RecordBatch) -> Iterator[Columns]:
    hashes, sizes = _hash_shingles(words, documents["text"])
    yield {
        **compute_key_stats(hashes),
        "doc_id": list_array(documents["doc_id"], [len(documents)]),
        "size": [sizes],
    }


def _build_postings(words: int, documents: pa.RecordBatch) -> pa.RecordBatch:
    hashes, sizes = _hash_shingles(words, documents["text"])
    ids = documents["doc_id"].to_numpy()
    return pa.record_batch(
        [hashes, np.repeat(ids, sizes), np.repeat(sizes.astype(np.int32), sizes)],
        schema=POSTING_SCHEMA,
    )


def _salt_hot_shingles(hot: np.ndarray, postings: pa.RecordBatch) -> np.ndarray:
    """Salt hot keys with ``doc_id``. Their frequencies are already known, so their postings need not be co-located."""
    keys = postings["token"].to_numpy().copy()
    is_hot = find_sorted_indices(hot, keys) >= 0
    keys[is_hot] += mix64(postings["doc_id"].to_numpy()[is_hot])
    return keys


def _tokenize_shared_shingles(
    load: LoadEstimate, bucket_id: int, postings: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the postings of shingles that occur more than once, with their hashes replaced by tokens."""
    hashes, inverse, frequencies = np.unique(
        postings["token"].to_numpy(), return_inverse=True, return_counts=True
    )
    shingle_ids = (bucket_id + 1 << BUCKET_SHIFT) + np.cumsum(frequencies > 1)
    hot_idx = find_sorted_indices(load.hot_keys, hashes)
    is_hot = hot_idx >= 0
    shingle_ids[is_hot], frequencies[is_hot] = (
        hot_idx[is_hot],
        load.hot_loads[hot_idx[is_hot]],
    )

    shared_idx = np.flatnonzero(frequencies[inverse] > 1)
    magnitudes = np.frexp(frequencies[inverse[shared_idx]])[1].astype(np.int64)
    tokens = magnitudes << MAGNITUDE_SHIFT | shingle_ids[inverse[shared_idx]]
    return postings.take(shared_idx).set_column(
        0, "token", pa.array(tokens.view(np.uint64))
    )


def _postings_to_sets(min_shared_percent: int, postings: pa.RecordBatch) -> Columns:
    tokens, ids, sizes = (column.to_numpy() for column in postings.columns)
    order = np.argsort(ids)
    columns = {"doc_id": [], "size": [], "tokens": [], "digest": []}
    for start, end in pairwise(find_run_offsets(ids[order]).tolist()):
        doc_id = int(ids[order[start]])
        size = int(sizes[order[start:end]].max())
        if 100 * (end - start) < min_shared_percent * size:
            continue
        doc_tokens = np.sort(tokens[order[start:end]].view(np.int64))
        doc_tokens = doc_tokens[find_run_offsets(doc_tokens)[:-1]]
        digest_input = (
            doc_tokens.tobytes() if len(doc_tokens) >= size else b"document %d" % doc_id
        )
        for column, value in zip(
            columns.values(),
            (
                doc_id,
                max(size, len(doc_tokens)),
                doc_tokens,
                xxhash.xxh3_128_digest(digest_input),
            ),
        ):
            column.append(value)
    return columns
