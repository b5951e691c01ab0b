"""Cluster near-duplicate embeddings with cross-polytope LSH (Andoni et al., 2015).

A vector is rotated by three passes of sign flips and fast Hadamard transforms, and hashed to its
nearest signed axis. A table's key combines several such hashes. Each vector is assigned to one
bucket per table and also probes the next closest buckets. Candidate pairs are verified by exact
cosine similarity, in tiles of bounded size that emit counts and a spanning forest instead of pairs.

Dense clusters skip pairwise comparison. Vectors within half the threshold angle of a dense bucket's
centroid form a *ball*, and by the triangle inequality all of them are linked.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    first,
    lit,
    sqrt,
    struct,
)

from bandwatch.llm.batches import (
    Columns,
    flat_map_batches,
    get_list_offsets,
    with_computed_columns,
)
from bandwatch.llm.grouping import replicate_to_tiles, with_representatives
from bandwatch.llm.words import mix64
from bandwatch.operators.components import connected_components, label_components
from bandwatch.operators.lookup import broadcast_if_small
from bandwatch.workspace import materialize

# Target number of array elements per rotation batch.
_WORKING_SIZE = 2**19


class CrossPolytope(NamedTuple):
    """LSH with `tables` keys of `hashes` axes in `width` dimensions, and `probes` probes per table."""

    width: int
    hashes: int
    tables: int
    probes: int = 8
    seed: int = 0

    @classmethod
    def planned(
        cls, n_vectors: int, dimensions: int, threshold: float, recall: float
    ) -> "CrossPolytope":
        """Choose a key length that makes random collisions rare among `n_vectors`, and enough
        tables to reach `recall` for pairs exactly at `threshold`. Closer pairs have higher recall.
        """
        width = max(32, 1 << (dimensions - 1).bit_length())
        trial = cls(width, math.ceil(math.log(256 * n_vectors, 2 * width)), tables=4)
        rng = np.random.default_rng(trial.seed)
        bases = np.linalg.qr(rng.standard_normal((500, width, 2)))[0]
        samples, orthogonal = bases[..., 0], bases[..., 1]
        neighbours = threshold * samples + math.sqrt(1 - threshold**2) * orthogonal
        collision_rate = (
            (trial.keys(samples)[..., :1] == trial.keys(neighbours)).any(axis=2).mean()
        )
        return trial._replace(
            tables=math.ceil(
                math.log1p(-recall) / math.log1p(-np.clip(collision_rate, 0.001, 0.9))
            )
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys by vector, table and probe. Probe 0 is the vector's own bucket."""
        batch_size = max(1, _WORKING_SIZE // (self.width * self.tables * self.hashes))
        batches = (
            vectors[start : start + batch_size]
            for start in range(0, len(vectors), batch_size)
        )
        return np.concatenate([self._probe(self._rotate(batch)) for batch in batches])

    def _rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Return rotated coordinates, indexed by hash, vector, table and axis."""
        shape = (3, self.width, self.hashes, 1, self.tables)
        signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        rotated = vectors.T.astype(np.float32)[:, None, :, None]
        for flips in signs:
            rotated = hadamard_transform(rotated * flips)
        return np.moveaxis(rotated, 0, -1)

    def _probe(self, rotated: np.ndarray) -> np.ndarray:
        """Return the lowest-cost probe keys. Each hash's axis costs its squared gap to the best."""
        keys = mix64(np.arange(1, self.tables + 1, dtype=np.uint64))[None, :, None]
        costs = np.zeros(keys.shape, np.float32)
        for coordinates in rotated:
            axes = np.argsort(-np.abs(coordinates), axis=-1)[..., : self.probes]
            values = np.take_along_axis(coordinates, axes, -1)
            gaps = (np.abs(values[..., :1]) - np.abs(values)) ** 2
            vertices = (2 * axes + (values < 0)).astype(np.uint64)
            keys = mix64(keys[..., None] + vertices[..., None, :]).reshape(
                *axes.shape[:2], -1
            )
            costs = (costs[..., None] + gaps[..., None, :]).reshape(keys.shape)
            best_probes = np.argsort(costs, axis=-1)[..., : self.probes]
            keys, costs = (
                np.take_along_axis(x, best_probes, -1) for x in (keys, costs)
            )
        return keys


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unscaled Walsh-Hadamard transform along axis 0, whose length must be a power of 2."""
    result, stride = values, 1
    while stride < len(values):
        pairs = result.reshape(len(values) // (2 * stride), 2, -1)
        result = np.stack(
            [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1
        )
        stride *= 2
    return result.reshape(values.shape)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.99,
    block_vectors: int = 1_024,
) -> DataFrame:
    """Cluster near-duplicates and return `vec_id`, `n_links`, `component_id` and `kept` per row.

    `vectors` has `vec_id`, `embedding` and `label`; other columns are ignored. Rows are linked if
    their labels and dimensions match and their double-precision cosine similarity is at least
    `threshold`. `component_id` is the minimum id in the connected component, and rows with that id
    are kept. Duplicate rows count separately and link to each other. A row has no links if its id,
    label or vector is null, or if the vector is empty, zero or has a null or non-finite element.
    Empty input produces empty output.
    """
    is_valid = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
                AND forall(embedding, x -> abs(x) < double('inf'))"""
    keyed_vectors = vectors.selectExpr(
        "vec_id",
        "embedding",
        "xxhash64(label, size(embedding)) AS scope",
        f"if({is_valid}, xxhash64(label, embedding), NULL) AS node",
    )
    points = (
        keyed_vectors.filter("node IS NOT NULL")
        .groupBy("node", "scope")
        .agg(count("*").alias("copies"), first("embedding").alias("embedding"))
    )
    points = materialize(points, "points")
    scopes = points.groupBy("scope", F.size("embedding").alias("dimensions")).count()
    max_count, max_dimensions = scopes.agg(F.max("count"), F.max("dimensions")).first()
    hashing = CrossPolytope.planned(
        max_count or 1, max_dimensions or 1, threshold, recall
    )

    schema = "buckets ARRAY<BIGINT>, codes ARRAY<INT>"
    hashed = with_computed_columns(
        points, ["scope", "embedding"], partial(_hash_embeddings, hashing), schema
    )
    hashed = materialize(hashed, "hashed")
    members = _find_candidate_buckets(hashed, hashing.probes)
    balls = _cluster_dense_buckets(members, points, threshold, block_vectors)
    links = flat_map_batches(
        _tiles(members, balls, hashed, block_vectors),
        partial(_verify_candidate_pairs, hashing=hashing, threshold=threshold),
        "node BIGINT, other BIGINT, n_links BIGINT",
    )
    links = materialize(links.union(balls), "links")

    degrees = (
        links.select("node", "n_links")
        .union(points.filter("copies > 1").selectExpr("node", "copies - 1"))
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )
    components = materialize(connected_components(links), "components")
    vector_degrees = keyed_vectors.select("vec_id", "node").join(
        materialize(degrees, "degrees"), "node", "left"
    )
    return with_representatives(vector_degrees, components, "vec_id").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "leader.vec_id AS component_id",
        "leader.vec_id <=> vec_id AS kept",
    )


def _normalize_embeddings(embeddings: pa.ListArray, width: int) -> np.ndarray:
    """Return L2-normalized double-precision vectors, zero-padded to `width`."""
    sizes = np.diff(get_list_offsets(embeddings))
    vectors = np.zeros((len(sizes), width))
    vectors[np.arange(width) < sizes[:, None]] = embeddings.flatten().to_numpy()
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _hash_embeddings(
    hashing: CrossPolytope, scopes: pa.Array, embeddings: pa.ListArray
) -> Columns:
    """Return each vector's scope-specific bucket keys, and the same keys as 32-bit codes."""
    keys = hashing.keys(_normalize_embeddings(embeddings, hashing.width)).view(np.int64)
    buckets = keys.reshape(len(scopes), -1) ^ scopes.to_numpy()[:, None]
    return list(buckets), list(buckets.astype(np.int32))


def _find_candidate_buckets(hashed: DataFrame, n_probes: int) -> DataFrame:
    """Return the assigned (`host`) and probing vectors of each bucket with a candidate pair."""
    entries = hashed.selectExpr(
        "node", "posexplode(buckets) AS (slot, bucket)"
    ).selectExpr(
        "bucket",
        "node",
        f"int(slot div {n_probes}) AS table",
        f"slot % {n_probes} = 0 AS host",
    )
    candidate_buckets = (
        entries.groupBy("bucket")
        .agg(expr("count(*) > 1 AND max(host) AS occupied"))
        .filter("occupied")
    )
    return materialize(
        entries.join(materialize(candidate_buckets, "buckets"), "bucket", "semi"),
        "members",
    )


def _cluster_dense_buckets(
    members: DataFrame, points: DataFrame, threshold: float, max_bucket_size: int
) -> DataFrame:
    """Return each clustered `node`, its `ball` (the minimum node id) and its `n_links` within it.

    A node near the centroids of several dense buckets is assigned to the largest bucket's ball.
    """
    dense_buckets = (
        members.filter("host")
        .groupBy("bucket")
        .count()
        .filter(col("count") > max_bucket_size)
    )
    dense_buckets = materialize(dense_buckets, "crowded")
    if dense_buckets.isEmpty():
        return members.selectExpr("node", "node AS ball", "0L AS n_links").limit(0)

    def normalize_batch(embeddings: pa.ListArray) -> Columns:
        sizes = np.diff(get_list_offsets(embeddings))
        return [
            [
                vector[:size]
                for vector, size in zip(
                    _normalize_embeddings(embeddings, sizes.max()), sizes
                )
            ]
        ]

    def dot(a: str, b: str) -> Column:
        return expr(
            f"aggregate(zip_with({a}, {b}, (x, y) -> x * y), 0D, (sum, x) -> sum + x)"
        )

    vectors = members.join(broadcast_if_small(dense_buckets), "bucket").join(
        points, "node"
    )
    vectors = with_computed_columns(
        vectors, ["embedding"], normalize_batch, "embedding ARRAY<DOUBLE>"
    )
    centroid = vector_to_array(Summarizer.mean(array_to_vector(col("embedding"))))
    centroids = (
        vectors.filter("host").groupBy("bucket", "scope").agg(centroid.alias("centre"))
    )
    # Cosine of half the threshold angle, plus a margin for floating-point error.
    min_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    ball_members = (
        vectors.join(
            broadcast_if_small(materialize(centroids, "centres")), ["bucket", "scope"]
        )
        .filter(dot("embedding", "centre") > min_cosine * sqrt(dot("centre", "centre")))
        .groupBy("node", "copies")
        .agg(expr("max(struct(count, bucket)).bucket AS bucket"))
    )
    ball_members = materialize(ball_members, "inside")
    totals = ball_members.groupBy("bucket").agg(
        F.min("node").alias("ball"), F.sum("copies").alias("n")
    )
    balls = ball_members.join(
        broadcast_if_small(materialize(totals, "totals")), "bucket"
    )
    return balls.selectExpr("node", "ball", "n - copies AS n_links")


def _tiles(
    members: DataFrame, balls: DataFrame, hashed: DataFrame, block: int
) -> DataFrame:
    """Group members and their vectors into tiles. Hosts are compared with members of higher `rank`.

    The vectors of a ball are moved from their LSH buckets into one dedicated bucket. Its hosts are
    the other vectors that shared a bucket with any of them, except those in a ball with a lower id.
    """
    assignments = members.join(broadcast_if_small(balls), "node", "left")
    ball_buckets = (
        assignments.filter("ball IS NOT NULL")
        .selectExpr("bucket", "ball AS nearby")
        .distinct()
    )
    neighbours = (
        assignments.join(
            broadcast_if_small(materialize(ball_buckets, "reach")), "bucket"
        )
        .filter("ball IS NULL OR ball > nearby")
        .selectExpr("nearby", "node", "0 AS table", "true AS host", "0L AS rank")
        .distinct()
    )
    candidates = (
        assignments.filter("ball IS NULL")
        .selectExpr("bucket", "node", "table", "host AS active", "node AS rank")
        .union(balls.selectExpr("ball", "node", "0", "false", "1L"))
        .union(neighbours)
    )
    member = struct(
        "node", "rank", "block", "partner", "active", "copies", "embedding", "codes"
    )
    return (
        replicate_to_tiles(materialize(candidates, "meetings"), lit(1 / block))
        .join(hashed, "node")
        .groupBy("tile", "scope", "table")
        .agg(collect_list(member).alias("members"))
    )


def _verify_candidate_pairs(
    piece: pa.RecordBatch, hashing: CrossPolytope, threshold: float
) -> Iterator[Columns]:
    """Yield each linked member of a tile with its component root and link count in that tile.

    A pair is counted once, in the first table where the higher node probes the lower node's bucket.
    """
    *scalars, embeddings, codes = piece["members"].flatten().flatten()
    nodes, ranks, blocks, partners, is_host, copies = (
        column.to_numpy(zero_copy_only=False) for column in scalars
    )
    unit_vectors = _normalize_embeddings(embeddings, hashing.width)
    codes = (
        codes.flatten().to_numpy().reshape(len(nodes), hashing.tables, hashing.probes)
    )
    roots = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for table, bounds in zip(
        piece["table"].to_pylist(), pairwise(get_list_offsets(piece["members"]))
    ):
        queries = np.arange(*bounds)
        hosts = queries[is_host[queries]]
        adjacency = unit_vectors[hosts] @ unit_vectors[queries].T >= threshold
        adjacency &= (ranks[hosts, None] < ranks[queries]) & (
            partners[hosts, None] == blocks[queries]
        )
        for earlier_table in range(table):
            if not adjacency.any():
                break
            host_codes, inverse = np.unique(
                codes[hosts, earlier_table, 0], return_inverse=True
            )
            adjacency &= ~(
                host_codes[:, None, None] == codes[queries, earlier_table]
            ).any(axis=2)[inverse]
        if adjacency.any():
            n_links[hosts] += adjacency @ copies[queries]
            n_links[queries] += copies[hosts] @ adjacency
            host_indices, query_indices = np.nonzero(adjacency)
            roots[queries] = queries[
                label_components(
                    len(queries), hosts[host_indices] - queries[0], query_indices
                )
            ]
    linked_indices = np.flatnonzero(n_links)
    yield nodes[linked_indices], nodes[roots[linked_indices]], n_links[linked_indices]
