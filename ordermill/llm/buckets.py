"""Partition billions of small records, such as suffixes or shingles, into buckets that each fit in task memory.

Shuffling these records as individual rows would multiply their size several times. Instead, each task sorts its
records by bucket and emits one compressed block per bucket. When there are too many buckets to keep the blocks large,
the records are radix-partitioned over several shuffles, one digit of the bucket ID at a time.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    expr,
    inline,
    spark_partition_id,
)

from ordermill.llm.arrays import (
    as_list,
    binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    list_array,
    find_run_offsets,
)
from ordermill.llm.frames import store
from ordermill.llm.tasks import Columns, map_batches, map_texts
from ordermill.operators.counting import union_all
from ordermill.session import get_shuffle_partitions

BLOCK_SCHEMA = "bucket long, block array<binary>"
KEY_STATS_SCHEMA = "load long, keys array<long>, loads array<long>"

MAX_FAN_OUT = 512
BUCKETS_PER_TASK = 32
REPARTITION_BYTES = 4 << 20

# A key is hot above this fraction of the average bucket load. The hot key list only affects routing, never results.
HOT_KEY_FRACTION = 0.125
MAX_HOT_KEYS = 500_000

BucketFunction = Callable[[int, pa.RecordBatch], Iterable[Columns]]


@dataclass(frozen=True)
class LoadEstimate:
    """The required number of buckets, and the sorted hot keys with their record counts."""

    buckets: int
    hot_keys: np.ndarray
    hot_loads: np.ndarray

    @classmethod
    def of(cls, key_stats_df: DataFrame, total: int, per_bucket: int) -> Self:
        """Estimate the load from the materialized :func:`compute_key_stats` output for every batch in the corpus."""
        num_buckets = max(
            get_shuffle_partitions(key_stats_df.sparkSession),
            math.ceil(total / per_bucket),
        )
        loads_df = (
            key_stats_df.select(inline(arrays_zip("keys", "loads")))
            .groupBy("keys")
            .agg(F.sum("loads").alias("load"))
        )
        hot_keys_df = loads_df.where(
            col("load") > HOT_KEY_FRACTION * total / num_buckets
        )
        hot_keys_table = (
            hot_keys_df.orderBy(desc("load"), "keys").limit(MAX_HOT_KEYS).toArrow()
        )
        keys = hot_keys_table["keys"].to_numpy().astype(np.uint64)
        order = np.argsort(keys)
        return cls(num_buckets, keys[order], hot_keys_table["load"].to_numpy()[order])


def compute_key_stats(keys: np.ndarray) -> Columns:
    """Return a batch's total record count and the count for each of its candidate hot keys."""
    unique_keys, counts = np.unique(keys, return_counts=True)
    is_frequent = counts >= 4
    return {
        "load": [len(keys)],
        "keys": [unique_keys[is_frequent].view(np.int64)],
        "loads": [counts[is_frequent]],
    }


@dataclass(frozen=True)
class Buckets:
    """Hash buckets for records with the schema ``layout``: non-null integer, binary or integer list columns.

    ``key`` maps each record to a uniformly distributed unsigned 64-bit value. Records with equal keys share a bucket.
    """

    count: int
    layout: pa.Schema
    key: Callable[[pa.RecordBatch], np.ndarray]
    max_fan_out: int = field(default_factory=lambda: MAX_FAN_OUT)

    def deal(
        self, records: pa.RecordBatch, width: int | None = None, wave: int | None = None
    ) -> Columns:
        """Partition records into compressed blocks, returned as ``BLOCK_SCHEMA`` rows.

        Each block covers ``width`` consecutive buckets and is keyed by the first bucket ID. If ``wave`` is given,
        only that wave's blocks are returned.
        """
        width = width or self._widths[0]
        bucket_ids = (self.key(records) >> np.uint64(32)) * np.uint64(
            self.count
        ) >> np.uint64(32)
        block_ids = (bucket_ids // np.uint64(width)).astype(
            np.min_scalar_type(self.count // width)
        )
        order = np.argsort(block_ids, kind="stable")
        if wave is not None:
            order = order[block_ids[order] % len(self._widths) == wave]
        block_offsets = find_run_offsets(block_ids[order])
        first_bucket_ids = block_ids[order[block_offsets[:-1]]].astype(np.int64) * width
        return {
            "bucket": first_bucket_ids,
            "block": _compress(records.take(order), block_offsets),
        }

    def apply_to_texts(
        self,
        texts_df: DataFrame,
        extract_records: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
        bucket_func: BucketFunction,
        schema: str,
    ) -> DataFrame:
        """Extract records from texts and process them with :meth:`apply`.

        If several shuffles are needed, the buckets are processed in the same number of waves. Each wave rescans the
        texts and cleans up its shuffle files before the next, so disk usage never exceeds one shuffle of all records.
        """

        def build_wave(wave: int) -> DataFrame:
            blocks_df = map_texts(
                texts_df,
                lambda batch: map(
                    partial(self.deal, wave=wave), extract_records(batch)
                ),
                BLOCK_SCHEMA,
            )
            return self.apply(blocks_df, bucket_func, schema)

        *earlier_waves, last_wave = map(build_wave, range(len(self._widths)))
        return union_all([*map(store, earlier_waves), last_wave])

    def apply(
        self, blocks_df: DataFrame, bucket_func: BucketFunction, schema: str
    ) -> DataFrame:
        """Call ``bucket_func`` with the ID and all records of each non-empty bucket."""
        for width, next_width in pairwise(self._widths):
            blocks_df = map_batches(
                self._shuffle(blocks_df, width),
                partial(self._deal_again, next_width),
                BLOCK_SCHEMA,
            )

        def process_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for bucket_id, blocks in _group_by_bucket(batches):
                yield from bucket_func(
                    bucket_id, _decompress(list(blocks), self.layout)
                )

        return map_batches(self._shuffle(blocks_df, 1), process_buckets, schema)

    @property
    def _widths(self) -> list[int]:
        num_shuffles = max(1, math.ceil(math.log(self.count, self.max_fan_out)))
        fan_out = math.ceil(self.count ** (1 / num_shuffles))
        return [fan_out**power for power in reversed(range(num_shuffles))]

    def _shuffle(self, blocks_df: DataFrame, width: int) -> DataFrame:
        """Repartition blocks so that each partition covers an equally sized range of buckets.

        A block spanning several buckets goes to the partition of one of them. The choice is a hash of the source
        partition and bucket IDs, so it is deterministic across task retries.
        """
        num_partitions = min(
            self.count,
            max(
                get_shuffle_partitions(blocks_df.sparkSession),
                self.count // BUCKETS_PER_TASK,
            ),
        )
        offset_sql = (
            f"pmod(hash(sender, bucket), least({width}, {self.count} - bucket))"
            if width > 1
            else "0"
        )
        partition_id = expr(
            f"int((bucket + {offset_sql}) * {num_partitions} div {self.count})"
        )
        shuffled_df = blocks_df.withColumn(
            "sender", spark_partition_id()
        ).repartitionById(num_partitions, partition_id)
        return shuffled_df.drop("sender").sortWithinPartitions("bucket")

    def _deal_again(
        self, width: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        for _, blocks in _group_by_bucket(batches):
            buffer, buffered_bytes = [], 0
            for block in blocks:
                if buffered_bytes >= REPARTITION_BYTES:
                    yield self.deal(_decompress(buffer, self.layout), width)
                    buffer, buffered_bytes = [], 0
                buffer.append(block)
                buffered_bytes += sum(map(len, block))
            yield self.deal(_decompress(buffer, self.layout), width)


def _group_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator]]:
    rows = (
        row
        for batch in batches
        for row in zip(as_list(batch["bucket"]), batch["block"], strict=True)
    )
    for bucket_id, group in groupby(rows, itemgetter(0)):
        yield bucket_id, (as_list(block.values) for _, block in group)


def _compress(
    records: pa.RecordBatch, block_offsets: np.ndarray
) -> list[tuple[bytes, ...]]:
    """Compress each record range into a block with one part per column. Lists and strings add a part for lengths."""
    parts = []
    for column in records.columns:
        if pa.types.is_integer(column.type):
            parts.append(_compress_ranges(column.to_numpy(), block_offsets))
        else:
            is_list = pa.types.is_list(column.type)
            values, offsets = (
                (column.values.to_numpy(), column.offsets.to_numpy())
                if is_list
                else get_bytes_and_offsets(column)
            )
            parts.append(
                _compress_ranges(np.diff(offsets).astype(np.int32), block_offsets)
            )
            parts.append(_compress_ranges(values, offsets[block_offsets]))
    return list(zip(*parts, strict=True))


def _compress_ranges(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Compress each range of values after splitting it into byte planes, which greatly improves integer compression."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    compress = zstandard.ZstdCompressor(level=1).compress
    return [
        compress(planes[:, start:end].tobytes())
        for start, end in pairwise(offsets.tolist())
    ]


def _decompress(blocks: list[list[bytes]], schema: pa.Schema) -> pa.RecordBatch:
    parts = zip(*blocks, strict=True)
    decompress = zstandard.ZstdDecompressor().decompress

    def read_next_part(dtype: pa.DataType) -> np.ndarray:
        planes = [
            np.frombuffer(decompress(part), np.uint8).reshape(dtype.byte_width, -1)
            for part in next(parts)
        ]
        return np.concatenate(planes, axis=1).T.ravel().view(dtype.to_pandas_dtype())

    columns = []
    for dtype in schema.types:
        if pa.types.is_integer(dtype):
            columns.append(read_next_part(dtype))
        elif pa.types.is_list(dtype):
            sizes = read_next_part(pa.int32())
            columns.append(list_array(read_next_part(dtype.value_type), sizes))
        else:
            sizes = read_next_part(pa.int32())
            columns.append(
                binary_array(read_next_part(pa.uint8()), sizes_to_offsets(sizes))
            )
    return pa.record_batch(columns, schema=schema)
