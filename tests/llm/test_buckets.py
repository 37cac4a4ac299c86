import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm.arrays import mix64
from ordermill.llm.buckets import (
    BLOCK_SCHEMA,
    KEY_STATS_SCHEMA,
    Buckets,
    LoadEstimate,
    compute_key_stats,
)
from ordermill.llm.queries import near_duplicates, repeated_passages
from ordermill.llm.tasks import map_batches
from tests.support import assert_same_rows, rows_of

ARROW_SCHEMA = pa.schema(
    {"key": pa.int64(), "name": pa.binary(), "numbers": pa.list_(pa.int32())}
)


@pytest.mark.parametrize(
    ("count", "max_fan_out"), [(1, 512), (50, 512), (50, 4), (300, 20)]
)
def test_routes_each_key_to_one_bucket_and_preserves_records(spark, count, max_fan_out):
    records = spark.range(-3000, 3000, numPartitions=5).selectExpr(
        "id div 3 AS key",
        "binary(repeat('é', int(id % 4))) AS name",
        "array_repeat(int(id), int(id % 3)) AS numbers",
    )
    buckets = Buckets(
        count, ARROW_SCHEMA, lambda batch: mix64(batch["key"].to_numpy()), max_fan_out
    )
    result = buckets.apply(
        map_batches(records, lambda batches: map(buckets.deal, batches), BLOCK_SCHEMA),
        lambda bucket, batch: [
            {**batch.to_pydict(), "call": [[bucket, len(batch)]] * len(batch)}
        ],
        "key long, name binary, numbers array<int>, call array<long>",
    )
    assert_same_rows(result.drop("call"), records)
    assert (
        result.select("key", "call").distinct().count()
        == records.select("key").distinct().count()
    )
    calls = rows_of(result.groupBy("call").count())
    assert all(batch_size == row_count for (_, batch_size), row_count in calls)
    assert (
        0.9 * count <= len(calls) == len({bucket for (bucket, _), _ in calls}) <= count
    )


@pytest.mark.parametrize("job", [repeated_passages, near_duplicates])
def test_multi_pass_shuffle_matches_single_shuffle(spark, small_shop, monkeypatch, job):
    expected = job(spark, small_shop).toArrow()
    monkeypatch.setattr("ordermill.llm.buckets.MAX_FAN_OUT", 2)
    assert_same_rows(job(spark, small_shop), expected)


def test_load_estimate_detects_hot_keys(spark):
    def compute_batch_stats(batches):
        return (
            compute_key_stats(batch["key"].to_numpy().view(np.uint64))
            for batch in batches
        )

    keys = spark.range(30_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, -1, id div 6) AS key"
    )
    estimate = LoadEstimate.of(
        map_batches(keys, compute_batch_stats, KEY_STATS_SCHEMA),
        total=30_000,
        per_bucket=1000,
    )
    assert (
        estimate.buckets,
        estimate.hot_keys.tolist(),
        estimate.hot_loads.tolist(),
    ) == (30, [2**64 - 1], [10_000])
