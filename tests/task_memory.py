"""Collect per-task memory metrics from the Spark event log."""

import contextlib
import json
import tempfile
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    """A task's input and output row counts and peak execution memory for sorts and aggregations."""

    rows_read: int
    rows_written: int
    peak_bytes: int
    # Unlike `peak_bytes`, this includes a writer's fallback sort once it hits its open file limit.
    granted_bytes: int


@contextlib.contextmanager
def recorded_tasks(spark: SparkSession, folder: Path) -> Iterator[list[Task]]:
    """Yield a list that is populated on exit with metrics for the tasks run inside the block."""
    log_dir = Path(tempfile.mkdtemp(dir=folder))
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        spark_context.hadoopConfiguration(),
    )
    tasks = []
    spark_context.listenerBus().waitUntilEmpty()
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield tasks
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "tasks").read_bytes().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            input_metrics = metrics["Input Metrics"]
            output_metrics = metrics["Output Metrics"]
            peak_bytes = metrics["Peak Execution Memory"]
            granted_bytes = metrics["Peak On Heap Execution Memory"]
            tasks.append(
                Task(
                    input_metrics["Records Read"],
                    output_metrics["Records Written"],
                    peak_bytes,
                    granted_bytes,
                )
            )
