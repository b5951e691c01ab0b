"""Helpers for restarting streaming jobs after a clean stop or a simulated crash."""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bandwatch.sources.record_folder import RecordFolder
from bandwatch.streaming.runner import finish
from tests.building import append_records


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest commit to simulate a crash between writing and committing a batch."""
    commits_dir = checkpoint_dir / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


class RestartableJob:
    """A streaming job that processes all available records in a `RecordFolder` on each run.

    The query is started by calling `start(records_df, checkpoint_dir)`.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: Path,
        start: Callable[[DataFrame, str], StreamingQuery],
    ) -> None:
        self.spark, self.start = spark, start
        self.inbox = base_dir / "inbox"
        self.checkpoint = base_dir / "checkpoint"

    def run(self, *records: tuple) -> StreamingQuery:
        if records:
            append_records(self.spark, self.inbox, list(records))
        query = self.start(
            RecordFolder(str(self.inbox)).stream(self.spark), str(self.checkpoint)
        )
        finish(query)
        return query

    def repeat_last_batch(self) -> None:
        delete_last_commit(self.checkpoint)
        self.run()
