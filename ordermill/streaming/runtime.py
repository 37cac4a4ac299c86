"""Shared runtime for the streaming jobs: file sources, state store configuration and query execution.

No job uses a watermark. Late and on-time rows affect the result in the same way, so it is independent of batch
sizes, arrival order and restarts. The trade-off is state that never expires; it is kept on disk, in RocksDB.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from ordermill.schema import to_ddl
from ordermill.session import default_settings
from ordermill.sources import csv, files

# State store defaults, captured when a query starts. Values already set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Cap the micro-batch size when processing a backlog, so little has to be reprocessed after a failure.
BATCH_BYTES_PER_CORE = 512 * 2**20

# With the default maxFileAge, Spark skips files modified more than a week before the newest file.
UNLIMITED_FILE_AGE = "36500d"


class StreamJob(ABC):
    """Base class for jobs that stream files from ``source`` and incrementally update tables in ``output``.

    The checkpoint is also stored in ``output``, so a job restarted with the same folders resumes where it stopped.
    """

    def __init__(self, spark: SparkSession, source: str, output: str):
        self.spark = spark
        self.source = source
        self.output = output
        self._followed: set[str] = set()

    @abstractmethod
    def changes(self) -> DataFrame:
        """Build the streaming plan. For aggregations, each micro-batch contains only the updated groups."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, because the batch is replayed after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or else process available files and stop.

        Only a job with a trigger interval can wait for a source table that does not exist yet; it assumes Parquet.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.changes()
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
            .trigger(**trigger)
        )
        missing_paths = sorted(
            path for path in self._followed if not files.exists(self.spark, path)
        )
        if missing_paths and not every:
            raise FileNotFoundError(
                f"There is no {' or '.join(missing_paths)}, and no CSV in its place."
            )
        with default_settings(self.spark, STATE_SETTINGS):
            return writer.start(checkpointLocation=f"{self.output}/checkpoint")

    def run(self, every: str | None = None) -> DataFrame:
        """:meth:`start` the job, block until it finishes or is stopped, and return the :meth:`result`."""
        self.start(every).awaitTermination()
        return self.result()

    def arrivals(self, table_name: str, columns: Mapping[str, str]) -> DataFrame:
        """Stream a source table from ``<table_name>.parquet``, or from ``<table_name>.csv`` if only that exists.

        The path may be a folder that receives new files, or a single file. A malformed record fails the job.
        """
        path = f"{self.source}/{table_name}"
        is_csv = files.exists(self.spark, f"{path}.csv") and not files.exists(
            self.spark, f"{path}.parquet"
        )
        reader, pattern = self.follow(f"{path}.csv" if is_csv else f"{path}.parquet")
        return reader.schema(to_ddl(columns)).load(pattern)

    def follow(self, path: str) -> tuple[DataStreamReader, str]:
        """Register a source path, and return a stream reader for its file extension and the glob pattern to load."""
        self._followed.add(path)
        folder, name = path.rsplit("/", 1)
        max_bytes = BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.format("parquet").options(
            maxBytesPerTrigger=max_bytes, maxFileAge=UNLIMITED_FILE_AGE
        )
        if name.endswith(".csv"):
            reader = reader.format("csv").options(
                **csv.build_read_options(csv.detect_line_separator(self.spark, path))
            )
        # Spark requires a literal path to be a directory; a glob may also match a single file, or nothing yet.
        return reader, f"{folder}/{{{name}}}"
