"""Materialize intermediate results so that they are computed only once."""

from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame

from ordermill.session import new_temp_path
from ordermill.sources import files
from ordermill.sources.tables import attach_observation, write_parquet

_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to shared temporary storage and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, a Parquet table supports column
    pruning in later steps and gives Spark accurate size statistics for choosing a join strategy.
    The files are retained until they are released or the application exits.
    """
    if frame in _cleanup_callbacks:
        return frame
    path = new_temp_path(frame.sparkSession, "intermediate")
    cleanup = files.create_temp_folder(frame.sparkSession, path)
    materialized_df = write_parquet(frame, f"{path}/rows")
    _cleanup_callbacks[materialized_df] = cleanup
    return materialized_df


def materialize_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics computed over all rows in the same pass."""
    observed_df, observation = attach_observation(frame, aggregates)
    return materialize(observed_df), observation.get


def release(*frames: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. They must not be read afterwards.

    Any other DataFrame is ignored.
    """
    for frame in frames:
        if cleanup := _cleanup_callbacks.pop(frame, None):
            cleanup()
