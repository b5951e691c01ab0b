"""A content-addressed store for WARC records.

An archive consists of two Parquet tables. `payloads` stores each distinct payload once, keyed by
SHA-256, and `headers` stores the exact header bytes of every record with its payload digest.
Records are reconstructed with a join. Payloads are deduplicated before the shuffle, and the joins
are between plain tables, so Spark can split skewed partitions when many records share a payload.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    crc32,
    lit,
    pmod,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
)

from bandwatch.llm.warc import RECORD_COLUMNS, field, build_revisit_header, write_warc
from bandwatch.sources.files import FileSystemClient
from bandwatch.workspace import eager_shuffle_cleanup, materialize

_SCHEMAS = {
    "payloads": "digest BINARY, payload BINARY",
    "headers": "entry STRING, warc_header BINARY, http_header BINARY, digest BINARY, size INT",
}


@dataclass(frozen=True)
class ContentArchive:
    spark: SparkSession
    folder: str

    def add(self, records: DataFrame) -> None:
        """Append `records`, including duplicates. Null headers and payloads are stored as empty.

        Payloads are written first, so an interrupted call leaves no orphaned headers. Concurrent
        writes to the same archive are not supported.
        """
        normalized = records.select(
            *(coalesce(name, lit(b"")).alias(name) for name in RECORD_COLUMNS)
        )
        hashed = normalized.withColumn("digest", _payload_digest())
        payloads = hashed.select("digest", "payload")
        if FileSystemClient(self.spark).exists(f"{self.folder}/payloads"):
            payloads = payloads.join(
                self.table("payloads").select("digest"), "digest", "anti"
            )
        headers = hashed.selectExpr(
            "uuid() AS entry",
            "warc_header",
            "http_header",
            "digest",
            "length(payload) AS size",
        )
        with eager_shuffle_cleanup(self.spark):
            for name, df in (("payloads", payloads.distinct()), ("headers", headers)):
                df.write.parquet(
                    f"{self.folder}/{name}", mode="append", compression="zstd"
                )
        if (
            not self.table("payloads")
            .groupBy("digest")
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            raise ValueError(f"{self.folder} has several payloads under one digest")

    def table(self, name: str) -> DataFrame:
        """Read the `headers` or `payloads` table."""
        return self.spark.read.schema(_SCHEMAS[name]).parquet(f"{self.folder}/{name}")

    def records(self) -> DataFrame:
        """Reconstruct all records byte for byte. A missing or corrupt payload raises an error."""
        return _with_payloads(self.table("headers"), self.table("payloads"))

    def export(
        self,
        folder: str,
        order: Column | None = None,
        min_bytes: int = 0,
        n_shards: int = 2,
    ) -> None:
        """Write WARC files to the new `folder`, replacing duplicate responses with revisit records.

        Among responses sharing a payload of at least `min_bytes`, the first by `order` is kept and
        the others refer to it. The default order is by date; nulls come last, and the header bytes
        break ties. Digests are split into `n_shards` shards and joined sequentially, so only one
        shard of the payloads is on the executors' disks at a time.
        """
        captures = self._with_originals(order, min_bytes)
        for shard in range(n_shards):
            in_shard = pmod(crc32("digest"), lit(n_shards)) == shard
            headers = captures.filter(in_shard)
            revisits = headers.filter("original IS NOT NULL").select(
                build_revisit_header(col("original"), col("entry")),
                "http_header",
                lit(b""),
            )
            payloads = self.table("payloads").filter(in_shard)
            full_records = _with_payloads(headers.filter("original IS NULL"), payloads)
            write_warc(full_records.union(revisits), f"{folder}/{shard}")

    def _with_originals(self, order: Column | None, min_bytes: int) -> DataFrame:
        """Return the headers, with the first capture's header as `original` on duplicate responses."""
        order = field("WARC-Date") if order is None else order
        is_eligible = (field("WARC-Type") == "response") & (col("size") >= min_bytes)
        headers = self.table("headers")
        sort_key = struct(order.isNull(), order, "warc_header", "entry")
        first_captures = (
            headers.filter(is_eligible)
            .groupBy("digest")
            .agg(F.min(sort_key).alias("first"), count("*").alias("n"))
            .filter("n > 1")
            .select("digest", struct("first.entry", "first.warc_header").alias("first"))
        )
        is_duplicate = is_eligible & (col("entry") != col("first.entry"))
        captures = headers.join(
            materialize(first_captures, "first-captures"), "digest", "left"
        ).select(
            *headers.columns,
            when(is_duplicate, col("first.warc_header")).alias("original"),
        )
        return materialize(captures, "captures")


def _with_payloads(headers: DataFrame, payloads: DataFrame) -> DataFrame:
    missing_payload_error = raise_error(
        concat(lit("no intact payload has the digest "), F.hex("digest"))
    )
    return (
        headers.join(
            payloads.filter(_payload_digest() == col("digest")), "digest", "left"
        )
        .withColumn("payload", coalesce("payload", missing_payload_error))
        .select(*RECORD_COLUMNS)
    )


def _payload_digest() -> Column:
    return unhex(sha2("payload", 256))
