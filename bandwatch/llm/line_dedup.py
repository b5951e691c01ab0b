"""Removing lines that repeat an earlier line, exactly or within a few edits. No Python runs.

Near repeats are found by a segment-partition edit join (Li et al., "Pass-Join", VLDB 2011). A line
is cut into `max_edits + 1` segments, so that one of them survives the edits. Lines probe an index
of segments, kept per band of lengths, with the few substrings where a survivor can lie. Candidates
are verified by a banded bit-parallel edit distance.

Only the existence of an earlier neighbour matters, so the join is a semi-join: it stops at a
line's first match and never emits pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    exists,
    expr,
    first,
    get,
    lit,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from bandwatch.llm.edit_distance import banded_distance, to_code_points, let
from bandwatch.llm.grouping import (
    left_join_results,
    materialize_without_coalescing,
    materialize_for_hash_join,
    text_id,
)
from bandwatch.workspace import materialize

# A segment that more distinct lines share is split further by `_class_keys`.
CROWDED_LINES = 32

_NUM_BIGRAM_HASHES = 3
_LINE_KEYS = ("doc_id", "text_id", "line_no")


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars: int = 24,
    report: str = "removed_lines",
) -> DataFrame:
    """`docs` without the lines of `repeated_lines`, whose numbers are in the column `report`.

    The other lines stay as they were. A text that loses all lines is empty; a null one stays null.
    Lines and texts may be of any length. Repeated rows are one document and fare alike; between
    different texts of one id, `text_id` decides. No rows give none. Other columns pass through, but
    for one named like `report`.
    """
    removed = (
        find_repeated_lines(docs, max_edits, min_chars)
        .groupBy("doc_id", "text_id")
        .agg(sort_array(collect_set("line_no")).alias(report))
    )
    marked = left_join_results(
        docs,
        materialize_for_hash_join(removed, "removed-lines"),
        doc_id=col("doc_id"),
        text_id=text_id(),
    )

    def rest(lines: Column) -> Column:
        kept = array_except(sequence(lit(0), F.size(lines) - 1), report)
        return concat_ws("\n", transform(kept, lambda number: lines[number]))

    untouched = col(report).isNull()
    return marked.withColumns(
        {
            "text": when(untouched, col("text")).otherwise(
                let(split("text", "\n"), rest)
            ),
            report: coalesce(report, array()),
        }
    )


def find_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 24
) -> DataFrame:
    """The place (`doc_id`, `text_id`, `line_no` from 0) of each line that repeats an earlier one.

    Lines end at LF and are compared without the spaces, tabs and CRs around them; blank lines
    never repeat. A line repeats another if they are equal, or if both have `min_chars` characters
    and at most `max_edits` insertions, deletions or substitutions turn one into the other. Earlier
    means a smaller place, in the same document too, whether or not that line is itself a repeat.
    Equal lines are recognized by a 64-bit hash. Rows without `doc_id` take no part.
    """
    if not 0 <= max_edits < min(min_chars, 30):
        raise ValueError("max_edits must be from 0 to 29, and less than min_chars")
    lines = (
        docs.filter("doc_id IS NOT NULL")
        .select("doc_id", text_id().alias("text_id"), "text")
        .select(
            "doc_id",
            "text_id",
            posexplode(split("text", "\n")).alias("line_no", "line"),
        )
        .select(
            struct(*_LINE_KEYS).alias("place"),
            btrim("line", lit(" \t\r")).alias("line"),
        )
        .filter("line != ''")
        .selectExpr("*", "xxhash64(line) AS line_id", "length(line) AS chars")
    )
    distinct = (
        lines.withColumn("keys", _segment_keys(max_edits, min_chars))
        .groupBy("line_id")
        .agg(
            F.min("place").alias("first"),
            count("*").alias("copies"),
            first("keys").alias("keys"),
        )
    )
    distinct = materialize(distinct, "distinct-lines")
    notable = (
        distinct.join(_find_matching_probes(distinct, max_edits), "line_id", "left")
        .filter("copies > 1 OR probes IS NOT NULL")
        .select("line_id", "first", "probes")
    )
    suspects = (
        lines.join(materialize_for_hash_join(notable, "notable-lines"), "line_id")
        .filter("place != first OR probes IS NOT NULL")
        .selectExpr(
            "place", "if(place = first, struct(line, probes), NULL) AS original"
        )
    )
    suspects = materialize(suspects, "suspect-lines")
    originals = (
        suspects.filter("original IS NOT NULL").select("place", "original.*").distinct()
    )
    exact = suspects.filter("original IS NULL").select("place")
    return exact.union(_find_near_duplicate_lines(originals, max_edits)).select(
        "place.*"
    )


def _segment_keys(max_edits: int, min_chars: int) -> Column:
    """A line's keys: first its own `max_edits + 1` segments, then its other probes.

    All lines of a length band are cut alike, the first half of the segments counted from the start
    and the others from the end. Some segment `i` survives with at most `i` edits before it and
    `max_edits - i` after it, which bounds how far it moves. A line that is just long enough for its
    band also probes the band below.
    """
    band_width = 4 * max_edits or 1
    chars = col("chars")
    excess = (chars - min_chars) % band_width
    moves = [(i, 0) for i in range(max_edits + 1)] + [
        (i, sign * shift)
        for i in range(max_edits + 1)
        for shift in range(1, min(i, max_edits - i) + 1)
        for sign in (-1, 1)
    ]

    def keys(band: Column) -> list[Column]:
        size = (band / (max_edits + 1)).cast("int")
        starts = [
            size * i if 2 * i <= max_edits else chars - size * (max_edits + 1 - i)
            for i in range(max_edits + 1)
        ]
        return [
            xxhash64(band, lit(i), substring("line", starts[i] + (shift + 1), size))
            for i, shift in moves
        ]

    own = keys(chars - excess)
    below = keys(chars - excess - band_width)
    borders = (excess < max_edits) & (chars >= min_chars + band_width)
    return when(borders, array(*own, *below)).when(chars >= min_chars, array(*own))


def _find_matching_probes(distinct: DataFrame, max_edits: int) -> DataFrame:
    """For each line, as `probes`, its keys under which an indexed line meets another line."""
    entries = distinct.select(
        "line_id", posexplode("keys").alias("slot", "key")
    ).select("line_id", "key", (col("slot") <= max_edits).alias("indexed"))
    shared = (
        entries.groupBy("key")
        .agg(count("*").alias("lines"), F.max("indexed").alias("has_indexed"))
        .filter("lines > 1 AND has_indexed")
        .select("key", (col("lines") > CROWDED_LINES).alias("crowded"))
    )
    return (
        entries.join(materialize_for_hash_join(shared, "shared-segments"), "key")
        .groupBy("line_id")
        .agg(collect_list(struct("key", "indexed", "crowded")).alias("probes"))
    )


def _char_class_keys(points: Column, max_edits: int) -> Column:
    """A hash of what a line holds of each of 2 * max_edits + 1 classes of characters.

    An edit touches two classes at most, so neighbours agree in one. The more two lines of one
    template differ, the less likely they do.
    """
    classes = 2 * max_edits + 1

    def key(number: int) -> Column:
        return xxhash64(
            lit(number), F.filter(points, lambda point: point % classes == number)
        )

    return array(*map(key, range(classes)))


def _parity_mask(items: Column) -> Column:
    """A bit for each item, modulo 64, that occurs an odd number of times."""
    one = lit(1).cast("long")
    return aggregate(
        items,
        one - 1,
        lambda bits, item: bits.bitwiseXOR(call_function("shiftleft", one, item)),
    )


def _bigram_parity_masks(points: Column) -> Column:
    """The `_parity` of a line's pairs of neighbouring characters, under independent hashes."""

    def parity(hashes: Column, number: int) -> Column:
        return _parity_mask(
            transform(hashes, lambda value: shiftright(value, 6 * number))
        )

    pairs = transform(points, lambda point, at: F.hash(point, get(points, at + 1)))
    return let(
        pairs,
        lambda hashes: array(*(parity(hashes, n) for n in range(_NUM_BIGRAM_HASHES))),
    )


def _find_near_duplicate_lines(originals: DataFrame, max_edits: int) -> DataFrame:
    """The `place` of each line that shares a key with an earlier line within `max_edits`.

    An edit changes two characters and four pairs of them at most, and one less of each if it
    changes the length. Counting those changes spares most candidates the full comparison.
    """
    points = col("points")
    crowded = exists("probes", lambda probe: probe["crowded"])
    sketched = originals.withColumn("points", to_code_points(col("line"))).select(
        *originals.columns,
        F.size(points).alias("chars"),
        _parity_mask(points).alias("singles"),
        when(crowded, _bigram_parity_masks(points)).alias("pairs"),
        when(crowded, _char_class_keys(points, max_edits)).alias("classes"),
    )
    entries = (
        materialize(sketched, "line-sketches")
        .selectExpr("*", "inline(probes)")
        .selectExpr("*", "explode(if(crowded, classes, array(0L))) AS class")
    )

    def few_changes(sketch: str, per_edit: int) -> Column:
        changes = (
            f"zeroifnull(bit_count(a.{sketch} ^ b.{sketch})) + abs(a.chars - b.chars)"
        )
        return expr(changes) <= per_edit * max_edits

    conditions = [
        expr("a.key = b.key AND a.class = b.class AND (a.indexed OR b.indexed)"),
        few_changes("singles", 2),
        *(few_changes(f"pairs[{number}]", 4) for number in range(_NUM_BIGRAM_HASHES)),
        expr("b.place < a.place"),
        banded_distance(col("a.line"), col("b.line"), max_edits) <= max_edits,
    ]
    near = entries.alias("a").join(entries.alias("b").hint("merge"), conditions, "semi")
    return materialize_without_coalescing(near.select("place"), "near-lines")
