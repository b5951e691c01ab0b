"""Temporary directories on storage that is shared by all executors and survives executor loss."""

import contextlib
import tempfile
import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from bandwatch.sources.files import FileSystemClient

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PROCESS_FOLDER = f"bandwatch-{uuid.uuid4().hex}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this process's directory on shared storage."""
    return f"{get_shared_folder(spark)}/{_PROCESS_FOLDER}/{label}-{uuid.uuid4().hex}"


def clear_temp_folders(spark: SparkSession) -> None:
    """Delete this process's `new_temp_path` directories. Call only once nothing reads from them."""
    FileSystemClient(spark).discard(f"{get_shared_folder(spark)}/{_PROCESS_FOLDER}")


@contextlib.contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` to the session config and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def eager_shuffle_cleanup(spark: SparkSession) -> contextlib.AbstractContextManager:
    """Return a context in which each write's shuffle files are deleted as soon as it finishes."""
    return session_settings(spark, {_SHUFFLE_CLEANUP_KEY: "true"})


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to shared storage as Parquet and read them back.

    This truncates lineage, so a result reused by several steps is computed once and survives
    executor loss.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, label)
    with eager_shuffle_cleanup(spark):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextlib.contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` and unpersist them on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
