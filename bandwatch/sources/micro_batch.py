"""Micro-batch identifiers that let idempotent sinks detect batches they have already written."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


class MicroBatch(NamedTuple):
    """A micro-batch identifier. `stream_id` is unique per checkpoint and stable across restarts."""

    stream_id: str
    number: int

    @property
    def name(self) -> str:
        return f"{self.stream_id}-{self.number:010d}"


def build_foreach_batch_writer(
    stream: DataFrame, write_batch: Callable[[DataFrame, MicroBatch], None]
) -> DataStreamWriter:
    """Return an unstarted writer that calls `write_batch` with each micro-batch and its ID."""

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        stream_id = rows.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if stream_id is None:
            raise RuntimeError(
                "the stream's id is only visible with PYSPARK_PIN_THREAD=true"
            )
        write_batch(rows, MicroBatch(stream_id, batch_id))

    return stream.writeStream.foreachBatch(process_batch)


def materialize_batch(rows: DataFrame) -> None:
    """Force evaluation of a skipped micro-batch, which a stream needs to commit its state."""
    rows.write.format("noop").mode("append").save()
