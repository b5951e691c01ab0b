"""Progress logging for monitoring streaming jobs, with one line per micro-batch."""

import logging

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from bandwatch.streaming.state import CLOCK_OFFSET_YEARS

_log = logging.getLogger(__name__)


def format_progress(progress: StreamingQueryProgress) -> str:
    """Format a batch's row count, duration, watermark (minus the clock offset) and late drops."""
    duration_seconds = progress.durationMs["triggerExecution"] / 1000
    parts = [
        f"batch {progress.batchId}: {progress.numInputRows} rows in {duration_seconds:.1f} s"
    ]
    year, _, rest = progress.eventTime.get("watermark", "0").partition("-")
    if int(year) > CLOCK_OFFSET_YEARS:
        parts.append(f"watermark {int(year) - CLOCK_OFFSET_YEARS:04d}-{rest}")
    # Rows are pre-aggregated before the watermark filter, so this undercounts late readings.
    if dropped_count := sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    ):
        parts.append(f"{dropped_count} late groups dropped")
    return ", ".join(parts)


def follow(query: StreamingQuery, poll_seconds: int = 5) -> None:
    """Log each batch until `query` terminates, raising if it fails. Stop the query if interrupted."""
    last_logged_batch_id, terminated = -1, False
    try:
        while not terminated:
            terminated = query.awaitTermination(poll_seconds)
            for progress in query.recentProgress:
                if (
                    progress.batchId > last_logged_batch_id
                    and "addBatch" in progress.durationMs
                ):
                    _log.info(format_progress(progress))
                    last_logged_batch_id = progress.batchId
    finally:
        query.stop()
