"""Cluster near-duplicate documents using DartMinHash signatures and LSH banding.

Texts whose signatures match in a band share a bucket. Candidates in each bucket are verified by
exact similarity, in bounded-size tiles that emit only a spanning forest rather than all pairs.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    row_number,
    when,
)

from bandwatch.llm.batches import Columns, get_list_offsets, map_batches
from bandwatch.llm.dart_minhash import (
    WeightedSets,
    compute_band_keys,
    build_shingle_sets,
)
from bandwatch.llm.grouping import (
    replicate_to_tiles,
    temp_column_name,
    text_id,
    with_block_counts,
    with_representatives,
)
from bandwatch.operators.components import connected_components
from bandwatch.operators.lookup import broadcast_if_small
from bandwatch.workspace import materialize

_BOUND_COLUMNS = 2_048


@dataclass(frozen=True)
class MinHashDeduplicator:
    """Deduplicate texts whose weighted Jaccard similarity is at least `threshold`.

    Word comparison ignores case and punctuation. A shingle that occurs n times has weight
    1 + ln(n), and a text shorter than a shingle counts as one shingle. A text with no words matches
    only identical texts; null is treated as empty. A pair with similarity s is found with
    probability 1 - (1 - s ** rows) ** bands, which is 99.8% at the threshold with the default
    settings. Pairs below the threshold are never linked directly.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 21
    rows: int = 6
    block_texts: int = 1_024
    block_bytes: int = 2**21

    def groups(self, docs: DataFrame) -> DataFrame:
        """Assign each row to a duplicate group, returning `doc_id`, `text_id`, `group_id` and `kept`.

        `group_id` is the smallest id in the connected component, and that document is kept; the
        smallest `text_id` breaks ties between rows with that id. Rows with a null id are kept and
        have no group. Texts are never truncated. Duplicate rows get the same result, empty input
        gives empty output, and other columns are ignored.
        """
        node = when(col("doc_id").isNotNull(), text_id())
        texts = docs.select("doc_id", node.alias("node"), "text")
        schema = "doc_id BIGINT, node BIGINT, size BIGINT, buckets ARRAY<BIGINT>"
        sketch_batch = partial(
            _compute_sketches,
            width=self.shingle_words,
            bands=self.bands,
            rows=self.rows,
        )
        sketches = materialize(map_batches(texts, sketch_batch, schema), "sketches")
        members = _find_candidate_buckets(sketches)
        candidate_keys = broadcast_if_small(members.select("doc_id", "node").distinct())
        candidates = texts.join(candidate_keys, ["doc_id", "node"], "semi").distinct()
        candidates = materialize(candidates.drop("doc_id"), "candidates")
        components = self._components(members.drop("doc_id"), candidates)
        return with_representatives(
            sketches.select("doc_id", "node"), components, "doc_id"
        ).selectExpr(
            "doc_id",
            "node AS text_id",
            "leader.doc_id AS group_id",
            "leader <=> struct(doc_id, node) AS kept",
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per group, even among identical rows, and all rows with a null id."""
        *key_columns, row_number_column = (temp_column_name() for _ in range(3))
        representatives = (
            self.groups(docs).filter("kept").select("doc_id", "text_id").distinct()
        )
        return (
            docs.withColumns(dict(zip(key_columns, (col("doc_id"), text_id()))))
            .join(
                materialize(representatives, "kept").toDF(*key_columns),
                key_columns,
                "semi",
            )
            .withColumn(
                row_number_column,
                row_number().over(
                    Window.partitionBy(*key_columns).orderBy(*key_columns)
                ),
            )
            .filter(col(row_number_column) == 1)
            .drop(*key_columns, row_number_column)
            .union(docs.filter("doc_id IS NULL"))
        )

    def _load(self) -> Column:
        return greatest(col("size") / self.block_bytes, lit(1 / self.block_texts))

    def _components(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Compute connected components from the verified matches within buckets.

        An oversized bucket is first partitioned into blocks by two independent hashes, which
        connects a large cluster of near duplicates in linear work. Members outside the bucket's
        largest component are then compared with the whole bucket, so no connection is missed.
        """
        members = with_block_counts(members, "bucket", self._load())
        blocks = members.selectExpr(
            "*", "explode(if(blocks > 1, array(0, 1), array(0))) AS deal"
        )
        blocks = blocks.selectExpr(
            "node",
            "true AS active",
            "xxhash64(bucket, deal, pmod(xxhash64(node, bucket, deal), blocks)) AS tile",
        )
        components = materialize(
            connected_components(self._links(blocks, texts)), "components"
        )
        oversized_buckets = members.filter("blocks > 1")
        if oversized_buckets.isEmpty():
            return components
        edges = self._links(
            replicate_to_tiles(
                _find_unresolved_buckets(oversized_buckets, components), self._load()
            ),
            texts,
        )
        return materialize(connected_components(edges.union(components)), "components")

    def _links(self, tile_members: DataFrame, texts: DataFrame) -> DataFrame:
        tiles = (
            tile_members.join(texts, "node")
            .groupBy("tile")
            .agg(
                expr("sort_array(collect_list(struct(node, active, text))) AS members")
            )
        )
        verify_batch = partial(
            _verify_candidate_pairs, width=self.shingle_words, threshold=self.threshold
        )
        return map_batches(tiles, verify_batch, "node BIGINT, other BIGINT")


def _compute_sketches(
    piece: pa.RecordBatch, width: int, bands: int, rows: int
) -> Columns:
    buckets = compute_band_keys(build_shingle_sets(piece["text"], width), bands, rows)
    return piece["doc_id"], piece["node"], pc.binary_length(piece["text"]), buckets


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple distinct texts, deduplicating identical buckets."""
    members = (
        sketches.filter("node IS NOT NULL")
        .groupBy("node", "size", "buckets")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "node", "size", explode("buckets").alias("bucket"))
    )
    candidate_buckets = (
        members.groupBy("bucket")
        .agg(count("*").alias("n"), bit_xor("node").alias("company"))
        .filter("n > 1")
        .groupBy("company")
        .agg(F.min("bucket").alias("bucket"))
    )
    candidate_buckets = broadcast_if_small(
        materialize(candidate_buckets.select("bucket"), "buckets")
    )
    return materialize(members.join(candidate_buckets, "bucket", "semi"), "members")


def _find_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return buckets with multiple components, marking members outside the largest as `active`."""
    labeled = members.join(components, "node", "left").selectExpr(
        "bucket", "node", "size", "coalesce(component, node) AS component"
    )
    labeled = materialize(labeled, "placed")
    largest_components = (
        labeled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            expr("max(struct(count, component)).component AS largest"),
            count("*").alias("n"),
        )
        .filter("n > 1")
    )
    return labeled.join(
        materialize(largest_components, "largest"), "bucket"
    ).selectExpr("bucket", "node", "size", "component != largest AS active")


def _verify_candidate_pairs(
    piece: pa.RecordBatch, width: int, threshold: float
) -> Columns:
    nodes, active, texts = piece["members"].flatten().flatten()
    active = active.to_numpy(zero_copy_only=False)
    sets = build_shingle_sets(texts, width)
    roots = np.concatenate(
        [
            start
            + _find_component_roots(
                sets.part(start, stop), active[start:stop], threshold
            )
            for start, stop in pairwise(get_list_offsets(piece["members"]))
        ]
    )
    non_root_indices = np.flatnonzero(roots != np.arange(len(roots)))
    return nodes.take(non_root_indices), nodes.take(roots[non_root_indices])


def _find_component_roots(
    sets: WeightedSets, active: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the lowest index in each non-empty set's component. Edges need an active endpoint."""
    unique_elements, codes = np.unique(sets.elements, return_inverse=True)
    totals = np.add.reduceat(sets.weights, sets.bounds[:-1])
    roots = np.arange(len(totals))
    for i, upper_bounds in zip(
        np.flatnonzero(active), _compute_overlap_upper_bounds(sets, codes, active)
    ):
        is_candidate = upper_bounds >= threshold * (totals + totals[i] - upper_bounds)
        if (roots[is_candidate] == roots[i]).all():
            continue
        set_slice = slice(sets.bounds[i], sets.bounds[i + 1])
        weights = np.zeros(len(unique_elements))
        weights[codes[set_slice]] = sets.weights[set_slice]
        overlaps = np.add.reduceat(
            np.minimum(weights[codes], sets.weights), sets.bounds[:-1]
        )
        merge_mask = np.zeros(len(roots), bool)
        merge_mask[roots[overlaps / (totals + totals[i] - overlaps) >= threshold]] = (
            True
        )
        roots[merge_mask[roots]] = merge_mask.argmax()
    return roots


def _compute_overlap_upper_bounds(
    sets: WeightedSets, codes: np.ndarray, active: np.ndarray
) -> np.ndarray:
    """Compute an upper bound on the weighted intersection of each active set with every set.

    Shared elements are bucketed into a few columns. The minimum of two weights is at most their
    geometric mean, so one matrix product bounds all pairs, and most can skip the exact comparison.
    """
    is_shared = np.bincount(codes) > 1
    num_columns = min(_BOUND_COLUMNS, is_shared.sum() + 1)
    set_indices = np.repeat(np.arange(len(active)), np.diff(sets.bounds))
    flat_indices = set_indices * num_columns + np.cumsum(is_shared)[codes] % num_columns
    bucketed_weights = np.bincount(
        flat_indices, sets.weights * is_shared[codes], len(active) * num_columns
    )
    sqrt_weights = np.sqrt(bucketed_weights, dtype=np.float32).reshape(-1, num_columns)
    # The margin allows for float32 rounding error.
    return 1.001 * (sqrt_weights[active] @ sqrt_weights.T)
