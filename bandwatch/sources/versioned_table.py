"""A merge-on-read Parquet table with exactly-once merges whose cost scales with batch size.

A merge appends its changes as a segment, and readers combine the segments. A segment becomes
visible once a manifest lists it; the manifest also records each stream's last merged batch.

    <path>/<segment>/part-*.parquet
    <path>/_manifests/<version>.json
"""

import json
import math
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from bandwatch.sources.files import FileSystemClient
from bandwatch.sources.micro_batch import (
    MicroBatch,
    materialize_batch,
    build_foreach_batch_writer,
)

# Number of recent versions to retain so that in-flight reads of them can finish.
RETAINED_VERSIONS = 20
# Size-tiered compaction merges this many similarly sized segments into one. Each row is rewritten
# once every time the table grows by this factor, and the number of segments to read stays small.
FAN_IN = 8

Transform = Callable[[DataFrame], DataFrame]


class VersionedTable:
    """Single-writer table. `combine` must reduce rows in any order or grouping to one per key."""

    def __init__(
        self, spark: SparkSession, path: str, combine: Transform = lambda rows: rows
    ) -> None:
        self.spark = spark
        self.path = path
        self._combine = combine
        self._files = FileSystemClient(spark)
        # Maps each path written by this instance to the last version that references it.
        self._written: dict[str, int] = {}

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        manifest = self._manifest()
        if manifest is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return self._read(manifest, manifest["segments"])

    def create(self, schema: StructType) -> dict:
        """Create an empty table if none exists, and return the current manifest."""
        empty_manifest = {
            "version": 0,
            "schema": schema.jsonValue(),
            "segments": {},
            "batches": {},
        }
        return self._manifest() or self._commit(empty_manifest)

    def replace(self, rows: DataFrame) -> None:
        self._commit(self.create(rows.schema) | {"segments": self._write(rows)})

    def merge(self, changes: DataFrame, batch: MicroBatch | None = None) -> None:
        """Merge `changes` into the table. An already merged `batch` leaves the table unchanged."""
        manifest = self.create(changes.schema)
        if batch and self.holds(batch):
            materialize_batch(changes)
            return
        segments = manifest["segments"] | self._write(changes)
        for tier in sorted(set(segments.values())):
            tier_segments = [name for name in segments if segments[name] == tier]
            if len(tier_segments) >= FAN_IN:
                other_segments = {
                    name: segments[name]
                    for name in segments
                    if name not in tier_segments
                }
                segments = other_segments | self._write(
                    self._read(manifest, tier_segments)
                )
        batches = manifest["batches"] | (
            {batch.stream_id: batch.number} if batch else {}
        )
        self._commit(manifest | {"segments": segments, "batches": batches})

    def merging_writer(
        self, stream: DataFrame, summarize: Transform
    ) -> DataStreamWriter:
        """Return an unstarted writer that summarizes and merges each micro-batch exactly once."""
        self.create(summarize(stream).schema)
        return build_foreach_batch_writer(
            stream, lambda rows, batch: self.merge(summarize(rows), batch)
        )

    def holds(self, batch: MicroBatch) -> bool:
        """Return whether `batch` has already been merged."""
        manifest = self._manifest()
        return (
            manifest is not None
            and manifest["batches"].get(batch.stream_id, -1) >= batch.number
        )

    def leftovers(self) -> list[str]:
        """Return paths unreferenced by the latest version. Delete them only while no job runs.

        A writer deletes its own expired files, but never files from an earlier run.
        """
        active_segments = (
            self._manifest() or {"segments": self._files.names(self.path)}
        )["segments"]
        unused_segments = [
            name for name in self._files.names(self.path) if name not in active_segments
        ]
        old_manifests = [
            f"_manifests/{name}"
            for name in self._files.names(f"{self.path}/_manifests")[:-1]
        ]
        return [f"{self.path}/{name}" for name in unused_segments + old_manifests]

    def _manifest(self) -> dict | None:
        names = self._files.names(f"{self.path}/_manifests")
        if not names:
            return None
        return json.loads(self._files.read_text(f"{self.path}/_manifests/{names[-1]}"))

    def _read(self, manifest: dict, segments: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
        return self._combine(
            reader.parquet(*(f"{self.path}/{name}" for name in segments))
        )

    def _write(self, rows: DataFrame) -> dict[str, int]:
        """Write a segment and return a mapping from its name to its size tier."""
        name = f"segment-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{name}")
        self._written[name] = 0
        return {name: int(math.log(self._files.size(f"{self.path}/{name}"), FAN_IN))}

    def _commit(self, pending_manifest: dict) -> dict:
        version = pending_manifest["version"] + 1
        manifest = pending_manifest | {"version": version}
        name = f"_manifests/{version:012d}.json"
        staging_path = f"{self.path}/_manifests/_draft-{uuid.uuid4().hex}"
        self._files.write_text(staging_path, json.dumps(manifest))
        self._files.rename(staging_path, f"{self.path}/{name}")

        active_segments = self._written.keys() & manifest["segments"]
        self._written |= dict.fromkeys([name, *active_segments], version)
        for relative_path, last_used_version in list(self._written.items()):
            if last_used_version <= version - RETAINED_VERSIONS:
                self._files.discard(f"{self.path}/{relative_path}")
                del self._written[relative_path]
        return manifest
