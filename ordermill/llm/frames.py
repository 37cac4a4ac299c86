"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64

from ordermill.operators.joins import estimate_size_bytes
from ordermill.operators.materialize import materialize, materialize_with_metrics

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SMALL_FILE_BYTES = 256 << 20


def read_table(spark: SparkSession, base_path: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{base_path}/{table_name}.parquet")


def sanitize_text(text: Column | str = "text") -> Column:
    """Prepare text for all operators by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def spread(frame: DataFrame) -> DataFrame:
    """Repartition a DataFrame backed by a single small file, which might otherwise be processed by a single task."""
    if estimate_size_bytes(frame) > SMALL_FILE_BYTES or len(frame.inputFiles()) != 1:
        return frame
    return frame.repartition(frame.sparkSession.sparkContext.defaultParallelism)


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized ``text`` of each document."""
    return spread(
        documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    )


def bounded_sample(frame: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows for model fitting by lowest ``doc_id`` hash, independent of partitioning."""
    normalized_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    oversample_fraction = (2 * max_rows + 100) / max(frame.count(), 1)
    return (
        frame.filter(normalized_hash <= oversample_fraction)
        .orderBy(normalized_hash)
        .limit(max_rows)
    )


def store(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its upstream shuffle files."""
    with _shuffle_cleanup(frame.sparkSession):
        return materialize(frame)


def store_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize like :func:`store` and also return counts or sums over all rows, which are 0 for empty input."""
    with _shuffle_cleanup(frame.sparkSession):
        materialized_df, metrics = materialize_with_metrics(frame, **aggregates)
    return materialized_df, {name: metrics.get(name) or 0 for name in aggregates}


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup. By default, Spark keeps the files until garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)
