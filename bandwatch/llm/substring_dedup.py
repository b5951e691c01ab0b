"""Remove long word sequences that already appear in an earlier document.

The reference text is split into bounded-size shards, and a suffix automaton is built for each.
Documents are streamed through the automata to compute matching statistics, and every maximal span
of at least `min_words` matched words is removed. The automata are broadcast if their measured size
allows it; otherwise they are joined to the passages with a shuffle.

The corpus is matched against itself, and streaming all of it through every shard would be
quadratic, so word windows are routed to specific shards. A window's *anchor* is the minimum hash of
its word n-grams (its minimizer), a *segment* is a run of windows with the same anchor, and an
anchor's *home* is the first document that contains it. Identical windows have the same anchor, so
sharding by home co-locates them, and anchors found in only one document need no shard. Hashes are
used only for routing: a word is removed only if an automaton matched it.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, floor, length, lit, struct

from bandwatch.llm.batches import (
    Columns,
    rows_to_columns,
    map_batches,
    with_computed_columns,
)
from bandwatch.llm.grouping import (
    left_join_results,
    materialize_without_coalescing,
    materialize_for_hash_join,
    text_id,
    with_block_counts,
)
from bandwatch.llm.suffix_automaton import SuffixAutomaton
from bandwatch.llm.words import hash_ngrams, sliding_reduce, split_words
from bandwatch.operators.lookup import broadcast_if_small
from bandwatch.workspace import materialize

# A shard's passages are streamed in batches of this size, each of which can run as a separate task.
PASSAGE_BATCH_BYTES = 2**20

_DOC_KEYS = ["doc_id", "text_id"]
_SPAN_SCHEMA = "doc_id BIGINT, text_id BIGINT, start INT, stop INT"
_get_span_bounds = itemgetter("start", "stop")


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 50, shard_words: int = 100_000
) -> DataFrame:
    """Remove the spans found by `find_repeated_spans`, along with their trailing whitespace.

    Adds `n_words` (the original word count), `n_removed` and `removed_spans`. All other whitespace
    is preserved, and null text stays null. Texts may be any length, and duplicate rows get the same
    result. Empty input gives empty output. Other columns pass through, but those with the same names
    as the output columns are overwritten.
    """
    spans = (
        find_repeated_spans(docs, min_words, shard_words)
        .groupBy(*_DOC_KEYS)
        .agg(expr("sort_array(collect_set(struct(start, stop))) AS removed_spans"))
    )
    spans = materialize_for_hash_join(spans, "spans")
    annotated = left_join_results(docs, spans, doc_id=col("doc_id"), text_id=text_id())

    def remove_from_batch(texts: pa.Array, spans: pa.Array) -> Columns:
        return rows_to_columns(
            map(_remove_spans, texts.cast(pa.binary()).to_pylist(), spans.to_pylist()),
            4,
        )

    schema = """text STRING, n_words BIGINT, n_removed BIGINT,
                removed_spans ARRAY<STRUCT<start: INT, stop: INT>>"""
    return with_computed_columns(
        annotated, ["text", "removed_spans"], remove_from_batch, schema
    )


def find_repeated_spans(
    docs: DataFrame, min_words: int = 50, shard_words: int = 100_000
) -> DataFrame:
    """Return duplicate spans (`doc_id`, `text_id`, `start`, `stop`) as word offsets.

    Spans may overlap. Together they cover every window of `min_words` words that also appears in a
    document with a smaller `doc_id`. Words are split on ASCII whitespace and compared without
    normalization. Repeats within a document or between rows with the same id do not count. Rows
    with a null id are ignored.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", text_id().alias("text_id"), "text"
    )
    candidates = _find_candidate_segments(
        _build_segments(texts, min_words, math.ceil(0.4 * min_words))
    )
    candidates = _reroute_hot_anchors(candidates, texts, min_words, shard_words)
    passages = map_batches(
        texts.join(_assign_shards(candidates, shard_words), _DOC_KEYS),
        lambda batch: rows_to_columns(_extract_passages(batch), 6),
        "reference BOOLEAN, shard BIGINT, doc_id BIGINT, text_id BIGINT, start INT, words BINARY",
    )
    passages = materialize(passages, "passages")
    automata = broadcast_if_small(_build_automata(passages.filter("reference")))

    query_passages = passages.filter("NOT reference")
    passage_batches = (
        with_block_counts(
            query_passages, "shard", length("words") / PASSAGE_BATCH_BYTES
        )
        .groupBy("shard", expr("pmod(xxhash64(doc_id, start), blocks)"))
        .agg(expr("collect_set(struct(doc_id, text_id, start, words)) AS passages"))
    )
    return map_batches(
        passage_batches.join(automata, "shard").select("automaton", "passages"),
        lambda batch: rows_to_columns(_find_match_spans(batch, min_words), 4),
        _SPAN_SCHEMA,
    )


def _build_segments(texts: DataFrame, window_size: int, ngram_size: int) -> DataFrame:
    """Split `texts` into segments, each with its `anchor` and a `digest` of its windows."""

    def segment_batch(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"])
        hashes, row_indices = words.hashes(), words.owners()
        window_starts = np.flatnonzero(
            np.arange(len(hashes)) + window_size <= words.bounds[row_indices + 1]
        )
        if not len(window_starts):
            return [[]] * 6
        anchors = sliding_reduce(
            hash_ngrams(hashes, ngram_size), window_size - ngram_size + 1, np.minimum
        )[window_starts]
        row_indices = row_indices[window_starts]
        segment_offsets = np.flatnonzero(
            np.r_[True, (np.diff(anchors) != 0) | (np.diff(row_indices) != 0)]
        )
        digests = np.add.reduceat(
            hash_ngrams(hashes, window_size)[window_starts], segment_offsets
        )
        starts = (
            window_starts[segment_offsets] - words.bounds[row_indices[segment_offsets]]
        )
        stops = (
            starts
            + np.diff(segment_offsets, append=len(window_starts))
            + window_size
            - 1
        )
        ids = [batch[name].take(row_indices[segment_offsets]) for name in _DOC_KEYS]
        return [
            *ids,
            starts,
            stops,
            anchors[segment_offsets].view(np.int64),
            digests.view(np.int64),
        ]

    return map_batches(
        texts, segment_batch, f"{_SPAN_SCHEMA}, anchor BIGINT, digest BIGINT"
    )


def _find_candidate_segments(segments: DataFrame) -> DataFrame:
    """Return candidate query segments and the `reference` segments they may match, with `home`.

    Among identical segments only the first is a reference, however many documents repeat it.
    """
    segments = materialize(segments, "segments")
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(F.min("doc_id").alias("home"), F.max("doc_id").alias("latest"))
        .filter("home < latest")
    )
    candidates = materialize(
        segments.join(materialize_for_hash_join(shared_anchors, "anchors"), "anchor"),
        "shared",
    )
    references = (
        candidates.filter("doc_id < latest")
        .groupBy("anchor", "home", "digest")
        .agg(F.min(struct(*_DOC_KEYS, "start", "stop")).alias("first"))
        .selectExpr("first.*", "anchor", "home", "true AS reference")
    )
    query_segments = candidates.filter("doc_id > home").withColumn(
        "reference", lit(False)
    )
    return materialize(references, "references").union(
        query_segments.select(*references.columns)
    )


def _reroute_hot_anchors(
    candidates: DataFrame, texts: DataFrame, window_size: int, shard_words: int
) -> DataFrame:
    """Reroute the windows of hot anchors, whose references would exceed the shard size.

    A hot anchor comes from a common phrase that appears in many different contexts. Each of its
    windows becomes its own anchor, which has at most one reference.
    """
    anchor_sizes = (
        candidates.filter("reference")
        .groupBy("anchor")
        .agg(expr("sum(stop - start) AS n"))
    )
    hot_anchors = materialize(
        anchor_sizes.filter(col("n") > shard_words).select("anchor"), "crowded"
    )
    if hot_anchors.isEmpty():
        return candidates
    hot_anchors = broadcast_if_small(hot_anchors)
    spans = (
        candidates.join(hot_anchors, "anchor", "semi")
        .groupBy(*_DOC_KEYS)
        .agg(collect_set(struct("start", "stop")).alias("spans"))
    )
    spans = broadcast_if_small(materialize(spans, "crowded-spans"))
    window_segments = _build_window_segments(texts.join(spans, _DOC_KEYS), window_size)
    return candidates.join(hot_anchors, "anchor", "anti").unionByName(
        _find_candidate_segments(window_segments)
    )


def _build_window_segments(texts: DataFrame, window_size: int) -> DataFrame:
    """Build one segment per window in the `spans` of `texts`, anchored by the window's own hash."""

    def segment_batch(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"])
        is_window_start = np.zeros(len(words.codes), bool)
        for offset, spans in zip(words.bounds, batch["spans"].to_pylist()):
            for start, stop in map(_get_span_bounds, spans):
                is_window_start[offset + start : offset + stop - window_size + 1] = True
        window_starts = np.flatnonzero(is_window_start)
        row_indices = words.owners()[window_starts]
        starts = window_starts - words.bounds[row_indices]
        hashes = hash_ngrams(words.hashes(), window_size)[window_starts].view(np.int64)
        ids = [batch[name].take(row_indices) for name in _DOC_KEYS]
        return [*ids, starts, starts + window_size, hashes, hashes]

    return map_batches(
        texts, segment_batch, f"{_SPAN_SCHEMA}, anchor BIGINT, digest BIGINT"
    )


def _assign_shards(candidates: DataFrame, shard_words: int) -> DataFrame:
    """Assign each segment to a shard and group the assignments by document.

    A home document too large for one shard is split into contiguous chunks, so adjacent segments of
    a duplicate still go to the same shard and are shuffled as a single passage.
    """
    anchors = (
        candidates.filter("reference")
        .groupBy("home", "anchor")
        .agg(
            expr("sum(stop - start) AS words"),
            expr("min(if(doc_id = home, start, NULL)) AS at"),
        )
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("home").orderBy("at", "anchor")
    )
    chunks = anchors.select(
        "anchor", floor(cumulative_words / shard_words).alias("stretch")
    )
    chunks = broadcast_if_small(materialize(chunks.filter("stretch > 0"), "stretches"))
    total_words = (
        candidates.filter("reference").selectExpr("sum(stop - start)").first()[0] or 1
    )
    shard = expr(
        f"pmod(xxhash64(home, stretch), {math.ceil(total_words / shard_words)})"
    )
    routes = (
        candidates.join(chunks, "anchor", "left")
        .withColumn("shard", shard)
        .groupBy(*_DOC_KEYS)
        .agg(
            expr(
                "sort_array(collect_set(struct(reference, shard, start, stop))) AS routes"
            )
        )
    )
    return materialize_for_hash_join(routes, "routes")


def _extract_passages(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield one passage per contiguous run of segments with the same shard and `reference` flag."""
    for row in batch.to_pylist():
        words = row["text"].encode().split()
        for route_key, routes in groupby(
            row["routes"], itemgetter("reference", "shard")
        ):
            for start, stop in _merge_spans(map(_get_span_bounds, routes)):
                yield *route_key, row["doc_id"], row["text_id"], start, b" ".join(
                    words[start:stop]
                )


def _build_automata(references: DataFrame) -> DataFrame:
    def build_batch(batch: pa.RecordBatch) -> Columns:
        automata = (
            SuffixAutomaton.of(
                (passage["doc_id"], passage["words"].split()) for passage in shard
            )
            for shard in batch["passages"].to_pylist()
        )
        return batch["shard"], [automaton.to_bytes() for automaton in automata]

    passages = expr("collect_set(struct(doc_id, words)) AS passages")
    shards = references.groupBy("shard").agg(passages)
    automata = map_batches(shards, build_batch, "shard BIGINT, automaton BINARY")
    return materialize_without_coalescing(automata, "automata")


def _find_match_spans(batch: pa.RecordBatch, min_words: int) -> Iterator[tuple]:
    """Yield the maximal matching spans of at least `min_words` words in each batch of passages."""
    for row in batch.to_pylist():
        automaton = SuffixAutomaton.from_bytes(row["automaton"])
        for passage in row["passages"]:
            doc_id = passage["doc_id"]
            words = passage["words"].split()
            match_lengths = np.fromiter(
                automaton.matching_statistics(words, doc_id), np.int64
            )
            match_ends = np.flatnonzero(
                (match_lengths >= min_words) & (np.diff(match_lengths, append=0) <= 0)
            )
            stops = passage["start"] + match_ends + 1
            for span in _merge_spans(
                zip((stops - match_lengths[match_ends]).tolist(), stops.tolist())
            ):
                yield doc_id, passage["text_id"], *span


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    merged: list[tuple[int, int]] = []
    for start, stop in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], stop)
        else:
            merged.append((start, stop))
    return merged


def _remove_spans(text: bytes | None, spans: list[dict] | None) -> tuple:
    if text is None:
        return None, 0, 0, []
    padded_bytes = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (padded_bytes == 0x20) | (
        (padded_bytes >= 0x09) & (padded_bytes <= 0x0D)
    )
    byte_offsets = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    removed_spans = _merge_spans(map(_get_span_bounds, spans or []))
    boundaries = [
        0,
        *(byte_offsets[word_idx] for span in removed_spans for word_idx in span),
        len(text),
    ]
    retained_text = b"".join(
        text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        retained_text,
        len(byte_offsets) - 1,
        sum(stop - start for start, stop in removed_spans),
        removed_spans,
    )
