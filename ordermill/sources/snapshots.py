"""Atomic replacement of a set of tables, keeping the previous snapshot readable."""

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from ordermill.sources import files

# One slot is current, one is being written, and one lets readers of the previous snapshot finish.
NUM_SLOTS = 3


@dataclass(frozen=True)
class Snapshot:
    path: str
    version: int
    note: str
    layout: Mapping[str, dict] = field(default_factory=dict)


class SnapshotStore:
    """A folder of versioned snapshots, each written to an inactive slot and then committed with a version marker.

    A failed write leaves the current snapshot intact, and a job may read the current snapshot to compute the
    next. Slots are reused round-robin, so old snapshots never accumulate. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._slots = [f"{folder}/slot-{slot}" for slot in range(NUM_SLOTS)]

    def current(self) -> Snapshot | None:
        """Return the latest committed snapshot, or None if nothing has been published."""
        markers = {
            slot: files.read_text(self._spark, f"{slot}/_VERSION")
            for slot in self._slots
        }
        committed = [
            Snapshot(slot, **json.loads(marker))
            for slot, marker in markers.items()
            if marker
        ]
        return max(committed, key=lambda snapshot: snapshot.version, default=None)

    @contextmanager
    def publish(
        self, note: str = "", layout: Mapping[str, dict] | None = None
    ) -> Iterator[str]:
        """Yield the output path for the next snapshot, and commit it if the block exits without an error."""
        current = self.current()
        version = current.version + 1 if current else 0
        slot = self._slots[version % NUM_SLOTS]
        yield slot
        marker = {"version": version, "note": note, "layout": layout or {}}
        files.write_text(self._spark, f"{slot}/_VERSION", json.dumps(marker))
