"""Streaming deduplication by detecting first occurrences inside an aggregation.

``dropDuplicates`` on a stream shuffles every duplicate of a row to one task. An aggregation combines duplicates
map-side, so a row that is repeated a billion times shuffles only one row per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, expr


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add the micro-batch start time as ``batch_time``. It is checkpointed, so a replayed batch gets the same value."""
    return stream_df.withColumn("batch_time", current_timestamp())


def first_seen_in_batch(condition: str = "true") -> Column:
    """Build an aggregate that is true if a group first matches the SQL condition in this batch. Uses ``batch_time``."""
    seen_at = f"if({condition}, batch_time, NULL)"
    return expr(
        f"min({seen_at}) <=> current_timestamp() AND max({seen_at}) <=> current_timestamp()"
    )
