"""Cross-document exact substring deduplication using a depth-limited radix sort of all suffixes.

Only the first ``width`` bytes of a suffix (its *window*) determine whether it is a duplicate, so the sort stops at that
depth. The most significant digit of a window is its *anchor*, a minimizer: the minimum hash of its 16-byte substrings.
Adjacent windows usually share an anchor, so they are shuffled together as a *run* of text, at under 4 bytes per suffix.
Within a bucket, later passes sort by the window's bytes and prune groups that contain only one document. The groups
remaining at full depth are exactly the duplicate windows. Hashes only partition the windows; matches compare bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, struct

from ordermill.llm.arrays import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIERS,
    binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    enumerate_lists,
    copy_byte_ranges,
    find_sorted_indices,
    list_array,
    merge_spans,
    mix64,
    iter_batch_slices,
    find_run_offsets,
)
from ordermill.llm.buckets import (
    KEY_STATS_SCHEMA,
    Buckets,
    LoadEstimate,
    compute_key_stats,
)
from ordermill.llm.frames import store, store_with_metrics, select_texts
from ordermill.llm.tasks import MAX_BATCH_BYTES, Columns, map_texts
from ordermill.operators.materialize import release

WORD_BYTES = 8
RUNS_PER_BUCKET = 300_000
# Number of windows processed at a time, sized so that their arrays fit in the CPU cache.
WINDOWS_PER_BATCH = 1 << 15

# ``starts`` lists the offsets of a run's text in its document; ``anchor_at`` is the anchor's offset in that text.
# A row with ``settled`` > 0 has no text: that many bytes from each start are already known to be duplicates.
RUN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "starts": pa.list_(pa.int32()),
        "text": pa.binary(),
        "anchor_at": pa.uint8(),
        "settled": pa.int32(),
    }
)
# Sentinel for ``anchor_at``: the run is a single window whose anchor is a hot key, too skewed to partition by.
NO_ANCHOR = 255

Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


def remove_duplicate_spans(documents: DataFrame, width: int = 50) -> DataFrame:
    """Remove all bytes covered by :func:`find_duplicate_spans` from the documents.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the merged and sorted ``removed`` spans, and the ``kept``
    bytes. ``kept`` is binary because a span boundary may split a character. Null text is treated as empty. Rows with
    the same id have the same spans removed, clipped to each row's length.
    """
    spans = store(find_duplicate_spans(documents, width))
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_texts(
        select_texts(documents).join(spans_by_doc, "doc_id", "left"),
        _remove_spans,
        schema,
    )


def find_duplicate_spans(documents: DataFrame, width: int = 50) -> DataFrame:
    """Return byte spans (``doc_id``, ``start``, ``end``) covering every window also found under a smaller ``doc_id``.

    Spans may overlap. Texts are compared as UTF-8; null, empty and short texts have no windows. Duplicates within a
    document are ignored, and rows with the same id are treated as copies of one document. Null ids are skipped.
    """
    if width < WORD_BYTES:
        raise ValueError(f"Windows must be at least {WORD_BYTES} bytes wide.")
    texts = select_texts(documents).filter("doc_id IS NOT NULL")
    sorter = _WindowSorter(width)

    key_stats, metrics = store_with_metrics(
        map_texts(texts, sorter.census, KEY_STATS_SCHEMA), runs=F.sum("load")
    )
    load = LoadEstimate.of(key_stats, metrics["runs"], RUNS_PER_BUCKET)
    release(key_stats)

    buckets = Buckets(load.buckets, RUN_SCHEMA, sorter.first_digits)
    # Map-side deduplication depends on row order, so sort each partition to keep task retries deterministic.
    return buckets.apply_to_texts(
        texts.sortWithinPartitions("doc_id"),
        lambda rows: sorter.to_sort(load.hot_keys, rows),
        lambda _, runs: [sorter.repeated(runs)],
        "doc_id long, start long, end long",
    )


@dataclass(frozen=True)
class _WindowSorter:
    """Stages of the distributed radix sort for fixed-width windows."""

    width: int

    def census(self, documents: pa.RecordBatch) -> Iterator[Columns]:
        data, text_offsets = get_bytes_and_offsets(documents["text"])
        for _, starts, _, anchor_offsets in self._find_runs(data, text_offsets):
            yield compute_key_stats(self._anchors(data, starts + anchor_offsets))

    def to_sort(
        self, hot_keys: np.ndarray, documents: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        """Yield a batch's runs, deduplicated by text. Runs with a hot anchor are split into single windows."""
        data, text_offsets = get_bytes_and_offsets(documents["text"])
        ids = documents["doc_id"].to_numpy()
        for doc_idx, starts, sizes, anchor_offsets in self._find_runs(
            data, text_offsets
        ):
            start_lists = list_array(
                (starts - text_offsets[doc_idx]).astype(np.int32), np.ones_like(starts)
            )
            runs, run_duplicates = _deduplicate_runs(
                _build_run_batch(
                    ids[doc_idx],
                    start_lists,
                    copy_byte_ranges(data, starts, sizes),
                    anchor_offsets,
                )
            )

            run_data, run_offsets = get_bytes_and_offsets(runs["text"])
            is_hot = (
                find_sorted_indices(
                    hot_keys,
                    self._anchors(
                        run_data, run_offsets[:-1] + runs["anchor_at"].to_numpy()
                    ),
                )
                >= 0
            )
            run_idx, window_offsets = enumerate_lists(
                np.where(is_hot, np.diff(run_offsets) - self.width + 1, 0)
            )
            texts = copy_byte_ranges(
                run_data,
                run_offsets[run_idx] + window_offsets,
                np.full(len(run_idx), self.width),
            )
            start_lists = _shift_starts(runs, run_idx, window_offsets)
            hot_windows, window_duplicates = _deduplicate_runs(
                _build_run_batch(
                    runs["doc_id"].take(run_idx), start_lists, texts, NO_ANCHOR
                )
            )

            yield pa.concat_batches(
                [
                    runs.filter(~is_hot),
                    hot_windows,
                    _build_resolved_runs(
                        _concat_and_merge_spans(run_duplicates, window_duplicates)
                    ),
                ]
            )

    def first_digits(self, runs: pa.RecordBatch) -> np.ndarray:
        """Hash each run by its anchor, or by its whole window if it has none. Resolved spans hash by ``doc_id``."""
        data, run_offsets = get_bytes_and_offsets(runs["text"])
        digits = runs["doc_id"].to_numpy().astype(np.uint64)
        anchor_offsets = runs["anchor_at"].to_numpy()
        anchored = np.flatnonzero(
            (anchor_offsets != NO_ANCHOR) & (runs["settled"].to_numpy() == 0)
        )
        digits[anchored] = self._anchors(
            data, run_offsets[anchored] + anchor_offsets[anchored]
        )

        unanchored = np.flatnonzero(anchor_offsets == NO_ANCHOR)
        digits[unanchored] = 0
        for depth in range(0, self.width, WORD_BYTES):
            digits[unanchored] = (
                mix64(digits[unanchored])
                + _view_as_words(data)[
                    run_offsets[unanchored] + min(depth, self.width - WORD_BYTES)
                ]
            )
        return mix64(digits)

    def repeated(self, bucket: pa.RecordBatch) -> Columns:
        """Return the duplicate spans across all runs in a bucket."""
        resolved_sizes = bucket["settled"].to_numpy()
        runs, run_duplicates = _deduplicate_runs(bucket.filter(resolved_sizes == 0))
        spans = [
            run_duplicates,
            _runs_to_spans(
                bucket,
                np.flatnonzero(resolved_sizes),
                0,
                resolved_sizes[resolved_sizes > 0],
            ),
        ]

        data, run_offsets = get_bytes_and_offsets(runs["text"])
        ids = runs["doc_id"].to_numpy()
        candidates, groups = _radix_sort_pass(self.first_digits(runs), ids)
        window_counts = np.diff(run_offsets)[candidates] - self.width + 1
        group_offsets = find_run_offsets(groups)
        for group_slice in iter_batch_slices(
            sizes_to_offsets(window_counts)[group_offsets], WINDOWS_PER_BATCH
        ):
            run_slice = slice(
                group_offsets[group_slice.start], group_offsets[group_slice.stop]
            )
            local_idx, window_offsets = enumerate_lists(window_counts[run_slice])
            run_idx = candidates[run_slice][local_idx]
            duplicate_idx = self._sort(
                data,
                run_offsets[run_idx] + window_offsets,
                ids[run_idx],
                groups[run_slice][local_idx] - group_slice.start,
            )
            spans.append(
                _concat_and_merge_spans(
                    _runs_to_spans(
                        runs,
                        run_idx[duplicate_idx],
                        window_offsets[duplicate_idx],
                        self.width,
                    )
                )
            )
        return dict(
            zip(
                ("doc_id", "start", "end"), _concat_and_merge_spans(*spans), strict=True
            )
        )

    def _sort(
        self, data: np.ndarray, starts: np.ndarray, ids: np.ndarray, groups: np.ndarray
    ) -> np.ndarray:
        """Radix sort each group of windows and return the indices of those that also occur in an earlier document."""
        words = _view_as_words(data, ">u8")
        window_idx = np.arange(len(starts))
        depth = 0
        while depth < self.width and len(window_idx):
            digit_bytes = min(
                self.width - depth, (63 - int(groups[-1]).bit_length()) // 8
            )
            read_offset = min(depth, self.width - WORD_BYTES)
            digits = (
                words[starts[window_idx] + read_offset]
                << np.uint64(8 * (depth - read_offset))
                >> np.uint64(64 - 8 * digit_bytes)
            )
            # NumPy shifts large arrays in place, leaving them big-endian, so use astype() rather than view().
            candidates, groups = _radix_sort_pass(
                groups << 8 * digit_bytes | digits.astype(np.int64), ids[window_idx]
            )
            window_idx = window_idx[candidates]
            depth = depth + digit_bytes
        min_ids = np.minimum.reduceat(ids[window_idx], find_run_offsets(groups)[:-1])
        return window_idx[ids[window_idx] > min_ids[groups]]

    def _find_runs(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """For each chunk of ``data``, yield its runs' document indices, absolute starts, sizes and anchor offsets."""
        start_limits = text_offsets[1:] - self.width + 1
        for chunk_start in range(0, start_limits[-1], MAX_BATCH_BYTES):
            is_start, anchor_offsets = self._scan(
                data[chunk_start : chunk_start + MAX_BATCH_BYTES + self.width - 1]
            )
            is_start[
                text_offsets[
                    (text_offsets >= chunk_start)
                    & (text_offsets < chunk_start + len(is_start))
                ]
                - chunk_start
            ] = True
            local_starts = np.flatnonzero(is_start)
            starts = chunk_start + local_starts
            doc_idx = np.searchsorted(text_offsets, starts, "right") - 1
            window_counts = np.minimum(
                np.diff(local_starts, append=len(is_start)),
                start_limits[doc_idx] - starts,
            )
            is_valid = window_counts > 0
            yield doc_idx[is_valid], starts[is_valid], window_counts[
                is_valid
            ] + self.width - 1, anchor_offsets[local_starts[is_valid]]

    def _scan(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each window's anchor differs from the previous one, and the anchor's offset in the window."""
        n_candidates = min(self.width - self._gap - WORD_BYTES + 1, NO_ANCHOR)
        positions = np.arange(
            WINDOWS_PER_BATCH + self.width, dtype=np.uint64
        ) & np.uint64(255)
        anchor_changes, anchor_offsets = [], []
        for chunk_start in range(0, len(data) - self.width + 1, WINDOWS_PER_BATCH):
            chunk = data[chunk_start : chunk_start + WINDOWS_PER_BATCH + self.width - 1]
            words = _view_as_words(chunk).copy()
            n_windows = len(chunk) - self.width + 1
            min_hashes = _anchor_hash(
                words[: len(words) - self._gap], words[self._gap :]
            )
            min_hashes |= positions[: len(min_hashes)]
            covered = 1
            while covered < n_candidates:
                step = min(covered, n_candidates - covered)
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                covered = covered + step
            anchor_changes += [
                [True],
                min_hashes[1:n_windows] ^ min_hashes[: n_windows - 1] > 255,
            ]
            anchor_offsets.append(
                (min_hashes[:n_windows] - positions[:n_windows]).astype(np.uint8)
            )
        return np.concatenate(anchor_changes), np.concatenate(anchor_offsets)

    def _anchors(self, data: np.ndarray, places: np.ndarray) -> np.ndarray:
        return _anchor_hash(
            _view_as_words(data)[places], _view_as_words(data)[places + self._gap]
        )

    @property
    def _gap(self) -> int:
        """Byte offset between an anchor's two words, which overlap if the window is too narrow for both."""
        return min(WORD_BYTES, self.width - WORD_BYTES)


def _view_as_words(data: np.ndarray, kind: str = "<u8") -> np.ndarray:
    """Return a zero-copy view of the 64-bit word starting at each byte offset."""
    return np.ndarray(max(len(data) - WORD_BYTES + 1, 0), kind, data, strides=(1,))


def _anchor_hash(first_word: np.ndarray, second_word: np.ndarray) -> np.ndarray:
    """Hash an anchor's two words, reserving the low byte for a position."""
    return (first_word * GOLDEN_GAMMA + second_word) * MIX_MULTIPLIERS[0] & ~np.uint64(
        255
    )


def _radix_sort_pass(
    keys: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by key and drop single-document groups. Return the remaining row indices and their group ids."""
    order = np.argsort(keys)
    keys, ids = keys[order], ids[order]
    is_same_key = keys[1:] == keys[:-1]
    groups = sizes_to_offsets(~is_same_key)[: len(keys)]
    is_multi_doc = np.zeros(len(keys), bool)
    is_multi_doc[groups[1:][is_same_key & (ids[1:] != ids[:-1])]] = True
    remaining = np.flatnonzero(is_multi_doc[groups])
    return (
        order[remaining],
        sizes_to_offsets(np.diff(groups[remaining]) > 0)[: len(remaining)],
    )


def _deduplicate_runs(runs: pa.RecordBatch) -> tuple[pa.RecordBatch, Spans]:
    """Return one run per text with all its starts in the earliest document, plus later documents' duplicate spans."""
    encoded = runs["text"].dictionary_encode()
    ids = runs["doc_id"].to_numpy()
    text_codes = encoded.indices.to_numpy()
    min_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, text_codes, ids)
    is_duplicate = ids > min_ids[text_codes]

    keep_idx = np.flatnonzero(~is_duplicate)
    keep_idx = keep_idx[np.argsort(text_codes[keep_idx], kind="stable")]
    group_offsets = find_run_offsets(text_codes[keep_idx])
    starts = runs["starts"].take(keep_idx)
    merged_starts = pa.ListArray.from_arrays(
        starts.offsets.take(group_offsets), starts.values
    )
    unique_runs = _build_run_batch(
        min_ids,
        merged_starts,
        encoded.dictionary,
        runs["anchor_at"].to_numpy()[keep_idx[group_offsets[:-1]]],
    )
    return unique_runs, _runs_to_spans(
        runs,
        np.flatnonzero(is_duplicate),
        0,
        np.diff(get_bytes_and_offsets(runs["text"])[1])[is_duplicate],
    )


def _build_run_batch(
    ids, starts: pa.Array, texts: pa.Array, anchor_offsets=0, settled=0
) -> pa.RecordBatch:
    metadata_columns = np.full(len(ids), anchor_offsets, np.uint8), np.full(
        len(ids), settled, np.int32
    )
    return pa.record_batch([ids, starts, texts, *metadata_columns], schema=RUN_SCHEMA)


def _build_resolved_runs(spans: Spans) -> pa.RecordBatch:
    ids, starts, ends = spans
    start_lists = list_array(starts.astype(np.int32), np.ones_like(starts))
    return _build_run_batch(
        ids, start_lists, pa.repeat(b"", len(ids)), settled=ends - starts
    )


def _shift_starts(
    runs: pa.RecordBatch, rows: np.ndarray, offsets: np.ndarray | int
) -> pa.Array:
    """Return the ``starts`` of the selected runs, shifted forward by ``offsets``."""
    starts = runs["starts"].take(rows)
    start_counts = starts.value_lengths().to_numpy()
    shifts = np.repeat(np.broadcast_to(offsets, rows.shape), start_counts).astype(
        np.int32
    )
    return list_array(starts.values.to_numpy() + shifts, start_counts)


def _runs_to_spans(
    runs: pa.RecordBatch,
    rows: np.ndarray,
    offsets: np.ndarray | int,
    sizes: np.ndarray | int,
) -> Spans:
    """Convert a byte range within each selected run to spans in its document."""
    start_lists = _shift_starts(runs, rows, offsets)
    parent_idx = start_lists.value_parent_indices().to_numpy()
    starts = start_lists.values.to_numpy().astype(np.int64)
    return (
        runs["doc_id"].to_numpy()[rows[parent_idx]],
        starts,
        starts + np.broadcast_to(sizes, rows.shape)[parent_idx],
    )


def _concat_and_merge_spans(*spans: Spans) -> Spans:
    return merge_spans(*map(np.concatenate, zip(*spans, strict=True)))


def _remove_spans(documents: pa.RecordBatch) -> Iterator[Columns]:
    data, text_offsets = get_bytes_and_offsets(documents["text"])
    starts, ends = (
        field.to_numpy() for field in documents["spans"].flatten().flatten()
    )
    doc_idx, _ = enumerate_lists(
        documents["spans"].value_lengths().fill_null(0).to_numpy()
    )
    ends = np.minimum(ends, np.diff(text_offsets)[doc_idx])
    doc_idx, starts, ends = merge_spans(
        *(column[starts < ends] for column in (doc_idx, starts, ends))
    )

    boundaries = np.concatenate(
        [[0], (np.stack([starts, ends]) + text_offsets[doc_idx]).T.ravel(), [len(data)]]
    )
    kept_bytes, _ = get_bytes_and_offsets(
        copy_byte_ranges(data, boundaries[::2], np.diff(boundaries)[::2])
    )
    span_counts = np.bincount(doc_idx, minlength=len(documents))
    yield {
        "doc_id": documents["doc_id"],
        "n_bytes": np.diff(text_offsets),
        "removed": list_array(
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]), span_counts
        ),
        "kept": binary_array(
            kept_bytes,
            text_offsets
            - sizes_to_offsets(ends - starts)[sizes_to_offsets(span_counts)],
        ),
    }
