"""Helpers for running vectorized text processing in Spark tasks, in Arrow batches of a few megabytes."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from ordermill.llm.arrays import get_bytes_and_offsets, iter_batch_slices
from ordermill.llm.frames import sanitize_text
from ordermill.session import new_temp_path, apply_default_settings
from ordermill.sources import files

MAX_BATCH_BYTES = 2 << 20

# The JVM and the Python worker each buffer several times the batch size, so keep Arrow batches near MAX_BATCH_BYTES.
ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(MAX_BATCH_BYTES * 15 // 16)
}

Columns = Mapping[str, object]
TextFunction = Callable[[Column | str], Column]

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_tasks(spark: SparkSession) -> None:
    """Set a small default Arrow batch size, and ship this package to executors unless it was loaded from an archive."""
    apply_default_settings(spark, ARROW_BATCH_CONF)
    package_root = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _prepared_contexts or not package_root.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_root.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_root.parent).as_posix(), source.read_bytes()
            )
    temp_dir = new_temp_path(spark, "code")
    files.create_temp_folder(spark, temp_dir)
    zip_path = f"{temp_dir}/ordermill-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _prepared_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to lists or arrays."""
    prepare_tasks(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _release_unused_memory()
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        _release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to all rows in batches limited by ``text`` size. An oversized text gets its own batch."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for batch_slice in _slice_by_bytes(batch["text"]):
                yield from func(batch[batch_slice])

    return map_batches(df, process_slices, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], object], return_type: str
) -> TextFunction:
    """Create an Arrow UDF from a batch function that returns one value per text. Nulls are passed as empty strings."""
    prepare_tasks(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(func(texts[batch_slice]), arrow_type)
                for batch_slice in _slice_by_bytes(texts)
            ]
        )

    return lambda text: text_udf(sanitize_text(text))


def _release_unused_memory() -> None:
    """Return unused memory to the OS, since workers are reused across tasks and allocators don't share freed memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _slice_by_bytes(texts: pa.Array) -> Iterator[slice]:
    return iter_batch_slices(get_bytes_and_offsets(texts)[1], MAX_BATCH_BYTES)
