"""The banded bit-parallel edit distance of Hyyrö (2003), as a column expression."""

import functools
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    get,
    getbit,
    greatest,
    left,
    length,
    lit,
    right,
    shiftright,
    split,
    struct,
    substr,
    transform,
    when,
)


def to_code_points(text: Column) -> Column:
    code_points = transform(split(text, ""), lambda char: F.ascii(char))
    return when(text == "", array()).otherwise(code_points)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if it is referenced repeatedly."""
    return transform(array(value), body)[0]


def banded_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Return the edit distance between two strings, capped at `max_edits + 1`.

    The 2 * max_edits + 1 diagonals around the main diagonal are packed into an integer, one bit
    each. The state fields `up` and `down` mark the positive and negative vertical deltas in a
    column of the dynamic programming matrix.
    """
    band_width = 2 * max_edits + 1
    band_mask = (1 << band_width) - 1

    def scan_band(inputs: Column) -> Column:
        def build_match_mask(char: Column, position: Column) -> Column:
            bits = (
                when(
                    get(inputs["a"], position + (bit - max_edits)) == char, 1 << bit
                ).otherwise(0)
                for bit in range(band_width)
            )
            return functools.reduce(operator.add, bits).cast("long")

        def advance_state(state: Column, diagonal_zero: Column) -> Column:
            hp = state["down"].bitwiseOR(
                diagonal_zero.bitwiseOR(state["up"]).bitwiseXOR(band_mask)
            )
            shifted_zero = shiftright(diagonal_zero, 1)
            vp = diagonal_zero.bitwiseAND(state["up"]).bitwiseOR(
                shifted_zero.bitwiseOR(hp).bitwiseXOR(band_mask)
            )
            edits = (
                state["edits"]
                + 1
                - getbit(diagonal_zero, inputs["surplus"] + max_edits)
            )
            return _band_state(vp, shifted_zero.bitwiseAND(hp), edits)

        def apply_match_mask(state: Column, match_mask: Column) -> Column:
            carry_bits = (match_mask.bitwiseAND(state["up"]) + state["up"]).bitwiseXOR(
                state["up"]
            )
            diagonal_zero = (
                carry_bits.bitwiseOR(match_mask)
                .bitwiseOR(state["down"])
                .bitwiseAND(band_mask)
            )
            next_state = let(
                diagonal_zero, lambda diagonal_zero: advance_state(state, diagonal_zero)
            )
            return when(state["edits"] > max_edits, state).otherwise(next_state)

        initial_state = _band_state(
            lit(band_mask >> max_edits << max_edits).cast("long"),
            lit(0).cast("long"),
            greatest(inputs["surplus"], lit(0)),
        )
        return aggregate(
            transform(inputs["b"], build_match_mask), initial_state, apply_match_mask
        )["edits"]

    def compute_distance(stripped: Column) -> Column:
        code_points = (to_code_points(stripped[side]).alias(side) for side in "ab")
        length_diff = length(stripped["a"]) - length(stripped["b"])
        return let(struct(*code_points, length_diff.alias("surplus")), scan_band)

    within_band = F.abs(length(a) - length(b)) <= max_edits
    return when(
        within_band, let(_strip_common_affixes(a, b), compute_distance)
    ).otherwise(max_edits + 1)


def _strip_common_affixes(a: Column, b: Column) -> Column:
    """Strip the common prefix and suffix, which do not affect the edit distance.

    Lengths are tried in descending powers of two, removing up to 1,023 characters from each end.
    """

    def strip_prefix(pair: Column, size: Column) -> Column:
        stripped = struct(*(substr(pair[side], size + 1).alias(side) for side in "ab"))
        return when(left(pair["a"], size) == left(pair["b"], size), stripped).otherwise(
            pair
        )

    def strip_suffix(pair: Column, size: Column) -> Column:
        stripped = struct(
            *(left(pair[x], length(pair[x]) - size).alias(x) for x in "ab")
        )
        return when(
            right(pair["a"], size) == right(pair["b"], size), stripped
        ).otherwise(pair)

    sizes = lit([2**power for power in range(9, -1, -1)])
    initial_pair = struct(a.alias("a"), b.alias("b"))
    return aggregate(sizes, aggregate(sizes, initial_pair, strip_prefix), strip_suffix)


def _band_state(vp: Column, vn: Column, edits: Column) -> Column:
    return struct(vp.alias("up"), vn.alias("down"), edits.alias("edits"))
