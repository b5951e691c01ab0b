"""Helpers for splitting skewed groups into bounded blocks and joining results back to rows."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    xxhash64,
)

from bandwatch.operators.lookup import broadcast_if_small
from bandwatch.workspace import materialize, session_settings


def text_id() -> Column:
    """Return a 64-bit hash of `text`, used to distinguish rows that share a `doc_id`."""
    return xxhash64(coalesce("text", lit("")))


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def materialize_for_hash_join(results: DataFrame, label: str) -> DataFrame:
    """Materialize results that scale with the corpus and add a shuffle hash join hint.

    The hint keeps the plan stable across data sizes and avoids sorting the large side of the join.
    """
    return materialize(results, label).hint("shuffle_hash")


def materialize_without_coalescing(rows: DataFrame, label: str) -> DataFrame:
    """Materialize with AQE partition coalescing disabled, for small but compute-heavy stages."""
    overrides = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(rows.sparkSession, overrides):
        return materialize(rows, label)


def left_join_results(
    rows: DataFrame, results: DataFrame, **join_keys: Column
) -> DataFrame:
    """Left join `results` on `join_keys`, adding its non-key columns to `rows`."""
    # Compute the join keys first, so the text is not shuffled just to be hashed again.
    left_aliases = {name: temp_column_name() for name in join_keys}
    right_aliases = {name: temp_column_name() for name in results.columns}
    conditions = [
        col(left_aliases[name]) == col(right_aliases[name]) for name in join_keys
    ]
    return (
        rows.withColumns(
            {left_aliases[name]: value for name, value in join_keys.items()}
        )
        .join(results.toDF(*right_aliases.values()), conditions, "left")
        .withColumns(
            {
                name: col(alias)
                for name, alias in right_aliases.items()
                if name not in join_keys
            }
        )
        .drop(*left_aliases.values(), *right_aliases.values())
    )


def with_block_counts(rows: DataFrame, key: str, load: Column) -> DataFrame:
    """Add `blocks`, the number of blocks each `key` group needs for a `load` of 1 per block."""
    counts = (
        rows.groupBy(key).agg(ceil(F.sum(load)).alias("blocks")).filter("blocks > 1")
    )
    counts = broadcast_if_small(materialize(counts, "block-counts"))
    return rows.join(counts, key, "left").fillna({"blocks": 1})


def replicate_to_tiles(members: DataFrame, load: Column) -> DataFrame:
    """Replicate each row of `members` (`bucket`, `node`, `active`) to every `tile` it belongs to.

    A tile contains one or two blocks of a bucket, each with a `load` of at most about 1. An active
    member is compared with its own block in that block's single-block tile, and with every other
    member of the bucket in the one tile that pairs their blocks. Two inactive members need not be
    compared. `block` is the member's own block, and `partner` is its paired block in this tile.
    """
    oversized_buckets = (
        members.withColumn("load", load)
        .groupBy("bucket")
        .agg(
            expr("sum(if(active, load, 0)) AS active_load"),
            expr("sum(if(active, 0, load)) AS passive_load"),
        )
        .filter("active_load + passive_load > 1")
        .selectExpr(
            "bucket", "ceil(active_load) AS actives", "ceil(passive_load) AS passives"
        )
    )
    block_expr = """CASE WHEN actives IS NULL THEN 0
                    WHEN active THEN pmod(node, actives)
                    ELSE actives + pmod(node, passives) END"""
    return (
        members.join(
            broadcast_if_small(materialize(oversized_buckets, "crowded")),
            "bucket",
            "left",
        )
        .withColumn("block", expr(block_expr))
        .withColumn("partners", expr("coalesce(actives + if(active, passives, 0), 1)"))
        .filter("partners > 0")
        .withColumn("partner", expr("explode(sequence(0, partners - 1))"))
        .withColumn(
            "tile",
            expr("xxhash64(bucket, least(block, partner), greatest(block, partner))"),
        )
        .select(*members.columns, "block", "partner", "tile")
    )


def with_representatives(
    rows: DataFrame, components: DataFrame, id_column: str
) -> DataFrame:
    """Add `leader`, the minimum (`id_column`, `node`) in each row's connected component.

    A node missing from `components` is a singleton. A row with a null node represents itself.
    """
    row_key = struct(id_column, "node")
    labeled = rows.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    labeled = materialize(labeled, "placed")
    representatives = labeled.groupBy("component").agg(
        F.min(row_key).alias("leader"), count("*").alias("n")
    )
    representatives = materialize(representatives.filter("n > 1").drop("n"), "leaders")
    return labeled.join(representatives, "component", "left").select(
        *rows.columns, coalesce("leader", row_key).alias("leader")
    )
