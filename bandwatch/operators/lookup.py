"""Lookup joins that measure table size before broadcasting and handle key skew by salting."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

BROADCAST_LIMIT_CONF_KEY = "spark.bandwatch.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# A key with this fraction of the rows is hot, so there are at most 1 / HOT_KEY_FRACTION hot keys.
HOT_KEY_FRACTION = 0.001
# Stream keys are not known in advance. Without a history, each key gets this many salt buckets.
STREAM_SALT_BUCKETS = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of `df` is within the session's broadcast limit."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_CONF_KEY, str(DEFAULT_BROADCAST_LIMIT))
    )
    row_bytes = lit(8 * (len(df.columns) + 1))
    for name, dtype in df.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            row_bytes += zeroifnull(octet_length(col(name).cast("string")))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` fits the broadcast limit. Otherwise a join shuffles it."""
    return broadcast(df) if fits_broadcast(df) else df


def join_lookup(
    rows: DataFrame, lookup: DataFrame, *keys: str, history: DataFrame | None = None
) -> DataFrame:
    """Inner join a batch or streaming DataFrame with `lookup` on `keys`.

    The lookup is broadcast if it fits the broadcast limit. Otherwise it is shuffled, with each hot
    key salted across all shuffle partitions. Hot keys are detected from `history` if given: past
    rows of a stream, or rows with the same keys that are cheaper to read.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys))
    salted_rows, replicated_lookup = _salt_join_inputs(
        rows, lookup, _salt_bucket_count(rows if history is None else history, keys)
    )
    return salted_rows.join(replicated_lookup, [*keys, "_lane"]).drop("_lane")


def create_snapshot(df: DataFrame, snapshot_dir: str) -> DataFrame:
    """Write a new snapshot of `df` under `snapshot_dir` and read it back.

    Spark rereads a joined file in every micro-batch, so the query could otherwise see a partial
    update. Snapshots also record the data that each run of a stream used.
    """
    path = f"{snapshot_dir}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_snapshot(
    stream: DataFrame,
    lookup: DataFrame,
    key: str,
    snapshot_dir: str,
    history: DataFrame | None = None,
) -> DataFrame:
    """Inner join a stream with a snapshot of `lookup`, written to `snapshot_dir` at call time.

    A lookup too large to broadcast is stored as a sorted, bucketed table, so that a micro-batch
    shuffles only its own rows. Only the keys that are hot in `history` are replicated.
    """
    if fits_broadcast(lookup):
        return stream.join(broadcast(create_snapshot(lookup, snapshot_dir)), key)
    spark = lookup.sparkSession
    table_name = f"bandwatch_lookup_{uuid.uuid4().hex}"
    n_salts = lit(1) if history is None else _salt_bucket_count(history, (key,))
    salted_stream, replicated_lookup = _salt_join_inputs(stream, lookup, n_salts)
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = replicated_lookup.repartition(n_buckets, key, "_lane").write.option(
        "path", f"{snapshot_dir}/{table_name}"
    )
    writer.bucketBy(n_buckets, key, "_lane").sortBy(key, "_lane").saveAsTable(
        table_name, "parquet"
    )
    return salted_stream.join(spark.table(table_name), [key, "_lane"]).drop("_lane")


def _salt_join_inputs(
    rows: DataFrame, lookup: DataFrame, n_salts: Column
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column `_lane` to `rows` and replicate each `lookup` row per salt value."""
    return (
        rows.withColumn("_lane", pmod(spark_partition_id(), n_salts)),
        lookup.withColumn("_lane", explode(sequence(lit(0), n_salts - 1))),
    )


def _salt_bucket_count(rows: DataFrame, keys: tuple[str, ...]) -> Column:
    """Return the number of salt buckets for each join key."""
    if rows.isStreaming:
        return lit(STREAM_SALT_BUCKETS)
    # Hashes depend on the data type, so cast the lookup's keys to the key types of `rows`.
    key_hash = xxhash64(
        *(col(name).try_cast(rows.schema[name].dataType) for name in keys)
    )
    hot_keys = (
        rows.select(key_hash.alias("key"))
        .freqItems(["key"], HOT_KEY_FRACTION)
        .first()[0]
    )
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return when(key_hash.isin(hot_keys), n_partitions).otherwise(1)
