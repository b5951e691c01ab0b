"""File operations that use the Hadoop FileSystem API to support any storage Spark can write to."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

# A partitioned write sorts each task's rows unless the task can keep one file open per partition.
# This limit covers a month of date partitions; beyond it, a task sorts its remaining rows.
CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
CONCURRENT_WRITERS_SETTINGS = {CONCURRENT_WRITERS_KEY: "32"}
# Each open file buffers a row group. This row group size keeps the total within 512 MiB.
ROW_GROUP_OPTIONS = {"parquet.block.size": str(16 * 2**20)}


class FileSystemClient:
    """Client for the Hadoop file systems accessible from a Spark session."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._conf = spark._jsc.hadoopConfiguration()

    def _resolve(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._conf), path

    def exists(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.exists(path)

    def is_file(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.isFile(path)

    def make_folder(self, location: str) -> None:
        fs, path = self._resolve(location)
        fs.mkdirs(path)

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in `directory`, excluding those Spark treats as hidden."""
        fs, path = self._resolve(directory)
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, location: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, path = self._resolve(location)
        return fs.getContentSummary(path).getLength()

    def read_text(self, location: str) -> str:
        fs, path = self._resolve(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode(errors="replace")
        finally:
            stream.close()

    def write_text(self, location: str, text: str, overwrite: bool = False) -> None:
        fs, path = self._resolve(location)
        stream = fs.create(path, overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        fs, path = self._resolve(target)
        if fs.exists(path):
            raise FileExistsError(target)
        if not fs.rename(self._path(source), path):
            raise OSError(f"could not rename {source} to {target}")

    def discard(self, location: str) -> None:
        """Recursively delete a file or directory. Use only on paths the caller created."""
        fs, path = self._resolve(location)
        fs.delete(path, True)


def write_segment(rows: DataFrame, output_dir: str, name: str) -> None:
    """Write `rows`, if any, to the partition `segment=<name>` of `output_dir`, unless it exists.

    The rows are staged in a hidden directory and then renamed, so the write is atomic for
    readers. They are computed even if the segment exists, because a stateful stream only commits
    its state when its output is computed.
    """
    write_segments(rows, [output_dir], lit(0), name)


def write_segments(
    rows: DataFrame, output_dirs: Sequence[str], dir_index: Column, name: str
) -> None:
    """Like `write_segment`, but route each row to `output_dirs[dir_index]` in a single pass.

    All directories must be on the same file system.
    """
    fs = FileSystemClient(rows.sparkSession)
    staging_dir = f"{output_dirs[0]}/_draft-{uuid.uuid4().hex}"
    rows.withColumn("segment", dir_index).write.parquet(
        staging_dir, partitionBy="segment"
    )
    for index, output_dir in enumerate(output_dirs):
        staging_path = f"{staging_dir}/segment={index}"
        segment_path = f"{output_dir}/segment={name}"
        fs.make_folder(output_dir)
        if fs.exists(staging_path) and not fs.exists(segment_path):
            fs.rename(staging_path, segment_path)
    fs.discard(staging_dir)


def overwrite_date_partitions(
    rows: DataFrame, path: str, date_col: str, covering: DataFrame
) -> None:
    """Overwrite the partitions of the table at `path` whose date occurs in `covering`.

    Dynamic partition overwrite only replaces dates that have rows, so the rest are truncated.
    """
    existing_partitions = FileSystemClient(rows.sparkSession).names(path)
    rows.hint("rebalance", date_col).write.option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path, mode="overwrite", partitionBy=date_col)
    if existing_partitions:
        empty_dates = covering.select(date_col).subtract(rows.select(date_col))
        partition_names = empty_dates.selectExpr(
            f"concat('{date_col}=', {date_col}) AS name"
        )
        for (name,) in partition_names.filter(
            col("name").isin(existing_partitions)
        ).collect():
            rows.drop(date_col).limit(0).write.parquet(
                f"{path}/{name}", mode="overwrite"
            )


def read_folder(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the Parquet file at `path`, or all Parquet files under it recursively."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def stream_folder(
    spark: SparkSession, path: str, schema: StructType | str, **options
) -> DataFrame:
    """Stream the files that `read_folder` would read, plus any added later."""
    if FileSystemClient(spark).is_file(path):
        # The file stream source requires a directory or glob, so match the single file with a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(path)
