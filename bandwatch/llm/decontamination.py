"""Detect exact and approximate matches of benchmark items in documents.

An item allowing k edits is split into k + 1 segments, so any match contains one segment unchanged.
An Aho-Corasick automaton finds the segments of all items in a single pass over a text, and the
window around each hit is verified with the bit-parallel edit distance of Myers (1999). No match
within the edit limit is missed. Texts are scanned map-side; only the matches are shuffled.
"""

import functools
import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    expr,
    length,
    lit,
    pmod,
    size,
    split,
    when,
    xxhash64,
)

from bandwatch.llm.batches import Columns, rows_to_columns, map_batches
from bandwatch.llm.grouping import left_join_results, temp_column_name, text_id
from bandwatch.llm.words import normalize_unicode, normalize_whitespace
from bandwatch.workspace import materialize

# The benchmark is broadcast in blocks of about this size, each for one pass over the documents.
BLOCK_CHARS = 2_000_000

_MATCH_SCHEMA = "text_id BIGINT, item_id BIGINT, distance INT"


def flag_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add `leaks` to `docs`: the (`distance`, `item_id`) of each matching item, closest first.

    Texts and items (`item_id`, `text`) are compared as lower-case words with single spaces and no
    punctuation. An item matches if a substring of the text is within `error_rate` edits per
    character of the whole item; `distance` is the minimum edit distance. Items without words never
    match, and very short items match wherever they occur. Duplicate items count once.

    Matching uses only the full text, so duplicate rows and rows without an id are handled like any
    other. Null or empty texts and an empty benchmark produce no matches. Empty input produces empty
    output, and an existing `leaks` column is replaced.
    """
    leaks = (
        _find_matches(docs, benchmark, error_rate, block_chars)
        .groupBy("text_id")
        .agg(expr("sort_array(collect_set(struct(distance, item_id))) AS leaks"))
    )
    flagged = left_join_results(docs, materialize(leaks, "leaks"), text_id=text_id())
    return flagged.withColumn("leaks", coalesce("leaks", array()))


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop the rows of `docs` that `flag_leaks` would flag, leaving the columns unchanged."""
    join_key = temp_column_name()
    matched_ids = (
        _find_matches(docs, benchmark, error_rate, block_chars)
        .select("text_id")
        .distinct()
    )
    return docs.join(
        materialize(matched_ids, "leaks").toDF(join_key),
        text_id() == col(join_key),
        "anti",
    )


def with_fragments(benchmark: DataFrame, min_chars: int = 50) -> DataFrame:
    """Extend `benchmark` with fragments of at least `min_chars` that line deduplication may leave.

    When an item appears in several documents, deduplication removes its inner lines from all but
    the first. Each line is therefore added as an item, as are the first and last lines together.
    """
    lines = split("text", "\n")
    outer_lines = when(
        size(lines) > 2, concat_ws("\n", lines[0], element_at(lines, -1))
    )
    fragments = F.filter(
        array_append(lines, outer_lines), lambda text: length(text) >= min_chars
    )
    texts = explode(array_append(fragments, col("text")))
    return benchmark.select("item_id", texts.alias("text"))


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`.

    Each column of the dynamic programming matrix is encoded as two bit vectors of positive (`vp`)
    and negative (`vn`) vertical deltas, so each text character costs a few integer operations.
    """
    char_masks: dict[str, int] = defaultdict(int)
    for position, char in enumerate(pattern):
        char_masks[char] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = full_mask ^ (full_mask >> 1)
    vp, vn = full_mask, 0
    min_distance = distance = len(pattern)
    for char in text:
        match_mask = char_masks[char]
        diagonal_zero = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & full_mask
        hp = vn | ((diagonal_zero | vp) ^ full_mask)
        hn = diagonal_zero & vp
        if hp & high_bit:
            distance += 1
        elif hn & high_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        hp <<= 1
        vp = ((hn << 1) | ((diagonal_zero | hp) ^ full_mask)) & full_mask
        vn = hp & diagonal_zero
    return min_distance


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, error_rate: float, block_chars: int
) -> DataFrame:
    if not 0 <= error_rate < 0.5:
        raise ValueError("error_rate must be at least 0 and less than 0.5")
    items = benchmark.select("item_id", "text").distinct()
    n_blocks = math.ceil(
        (items.agg(F.sum(length("text"))).first()[0] or 1) / block_chars
    )
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    texts = docs.select(text_id().alias("text_id"), "text")
    block_matches = (
        _scan_benchmark_block(texts, items.filter(block_id == n).toArrow(), error_rate)
        for n in range(n_blocks)
    )
    return functools.reduce(DataFrame.union, block_matches)


def _scan_benchmark_block(
    texts: DataFrame, block: pa.Table, error_rate: float
) -> DataFrame:
    """Broadcast one benchmark block and return its matches in `texts`."""
    patterns = normalize_whitespace(normalize_unicode(block["text"].combine_chunks()))
    items = [
        (item_id, pattern, max_edits, _split_pattern(pattern, 2 * (max_edits + 1)))
        for item_id, pattern in zip(block["item_id"].to_pylist(), patterns)
        for max_edits in [int(len(pattern) * error_rate)]
        if pattern
    ]
    automaton = ahocorasick.Automaton()
    for item_index, (_, pattern, max_edits, half_segments) in enumerate(items):
        segment_end = -1
        for segment_index, segment in enumerate(_split_pattern(pattern, max_edits + 1)):
            segment_end += len(segment)
            sibling_offset = 2 * (segment_index ^ 1)
            head, tail = half_segments[sibling_offset : sibling_offset + 2] or ("", "")
            if segment not in automaton:
                automaton.add_word(segment, [])
            automaton.get(segment).append(
                (item_index, segment_end, head, tail, len(segment + head + tail) + 1)
            )
    automaton.make_automaton()
    if not items:
        return texts.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    broadcast_index = texts.sparkSession.sparkContext.broadcast((items, automaton))

    def search_batch(batch: pa.RecordBatch) -> Columns:
        rows = zip(
            batch["text_id"].to_pylist(),
            normalize_whitespace(normalize_unicode(batch["text"])),
        )
        match_rows = (
            (key, *match)
            for key, text in rows
            for match in _search_text(text, *broadcast_index.value)
        )
        return rows_to_columns(match_rows, 3)

    matches = materialize(map_batches(texts, search_batch, _MATCH_SCHEMA), "matches")
    broadcast_index.destroy()
    return matches


def _search_text(
    text: str, items: list[tuple], automaton: ahocorasick.Automaton
) -> Iterator[tuple]:
    """Return the id and minimum distance of each item found in `text` within its edit limit."""
    min_distances: dict[int, int] = {}
    for item_index, start in set(_find_candidate_starts(text, automaton)):
        _, pattern, max_edits, half_segments = items[item_index]
        if min_distances.get(item_index) == 0:
            continue
        window = text[max(0, start - max_edits) : start + len(pattern) + max_edits]
        # An edit changes at most one half-segment. This check rejects nearly all false positives.
        if (
            sum(map(window.__contains__, half_segments))
            >= len(half_segments) - max_edits
        ):
            distance = substring_distance(pattern, window)
            if distance <= min_distances.get(item_index, max_edits):
                min_distances[item_index] = distance
    return (
        (items[item_index][0], distance)
        for item_index, distance in min_distances.items()
    )


def _find_candidate_starts(
    text: str, automaton: ahocorasick.Automaton
) -> Iterator[tuple[int, int]]:
    """Yield the item index and implied start offset for each candidate match in `text`.

    Adjacent segments are paired as siblings. A match has fewer edits than segments, so either an
    unpaired segment matches exactly or some pair has at most one edit. In that pair, one segment
    matches exactly and half of its sibling appears nearby. Hits without such a half are skipped.
    """
    for hit_end, entries in automaton.iter(text):
        for item_index, segment_end, head, tail, radius in entries:
            window = text[max(0, hit_end - radius) : hit_end + radius]
            if head in window or tail in window:
                yield item_index, hit_end - segment_end


def _split_pattern(pattern: str, n_segments: int) -> list[str]:
    bounds = (len(pattern) * i // n_segments for i in range(n_segments + 1))
    return [pattern[start:stop] for start, stop in pairwise(bounds)]
