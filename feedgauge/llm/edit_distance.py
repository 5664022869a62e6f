"""Banded bit-parallel edit distance as a Spark column expression (Myers, 1999; Hyyrö, 2003).

Strings are encoded as UTF-32 bytes so that any character can be indexed in constant time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    encode,
    getbit,
    least,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    struct,
    substring,
    when,
)

from feedgauge.llm.corpus import let

# The band of 2 * limit + 1 diagonals plus a carry bit must fit in a signed 64-bit integer.
MAX_EDIT_DISTANCE = 30

_CHAR_BYTES = 4
_BISECTION_STEPS = [1 << power for power in range(28, -1, -1)]


def to_code_points(text: Column | str) -> Column:
    """Encode a string as UTF-32, the fixed-width format the other functions here expect."""
    return encode(text, "UTF-32")


def char_count(chars: Column | str) -> Column:
    return shiftright(octet_length(chars), 2)


def slice_chars(chars: Column, start: Column, count: Column | int) -> Column:
    """Return up to ``count`` characters from the zero-based position ``start``."""
    return substring(chars, start * _CHAR_BYTES + 1, count * _CHAR_BYTES)


def _match_length(
    max_length: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Binary-search the length, up to ``max_length``, over which ``is_match(offset, step)`` holds."""
    return aggregate(
        lit(_BISECTION_STEPS),
        lit(0),
        lambda offset, step: when(
            (offset + step <= max_length) & is_match(offset, step), offset + step
        ).otherwise(offset),
    )


def _strip_common_affixes(left: Column, right: Column) -> Column:
    """Strip the common prefix and suffix from both strings; this never changes the distance."""
    min_length = least(char_count(left), char_count(right))

    def prefix_matches(offset: Column, step: Column) -> Column:
        return slice_chars(left, offset, step) == slice_chars(right, offset, step)

    def suffix_matches(offset: Column, step: Column) -> Column:
        chunks = [
            slice_chars(side, char_count(side) - offset - step, step)
            for side in (left, right)
        ]
        return chunks[0] == chunks[1]

    def strip_affixes(prefix_len: Column, suffix_len: Column) -> Column:
        sides = (left, right)
        return array(
            *(
                slice_chars(s, prefix_len, char_count(s) - prefix_len - suffix_len)
                for s in sides
            )
        )

    return let(
        _match_length(min_length, prefix_matches),
        lambda prefix_len: let(
            _match_length(min_length - prefix_len, suffix_matches),
            lambda suffix_len: strip_affixes(prefix_len, suffix_len),
        ),
    )


def _sweep_band(
    padded_pattern: Column, text: Column, length_diff: Column, limit: int
) -> Column:
    """Slide the band along the DP matrix column by column, tracking the final cell's diagonal.

    Bit ``k`` represents the row ``k - limit`` below the main diagonal. ``rises`` and ``falls``
    are the vertical delta vectors (VP and VN): they mark where the distance is one more or one
    less than in the row above.
    """
    width = 2 * limit + 1
    band_mask = lit((1 << width) - 1).cast("long")

    def bitwise_nor(first: Column, second: Column) -> Column:
        return first.bitwiseOR(second).bitwiseXOR(band_mask)

    def compute_diagonal_zero(state: Column, column: Column) -> Column:
        char = slice_chars(text, column, 1)
        vertical_pos = state["rises"]
        match_bits = [
            shiftleft(
                (slice_chars(padded_pattern, column + bit, 1) == char).cast("long"), bit
            )
            for bit in range(width)
        ]
        return let(
            sum(match_bits[1:], match_bits[0]),
            lambda match_mask: (match_mask.bitwiseAND(vertical_pos) + vertical_pos)
            .bitwiseXOR(vertical_pos)
            .bitwiseOR(match_mask)
            .bitwiseOR(state["falls"])
            .bitwiseAND(band_mask),
        )

    def next_state(state: Column, diagonal_zero: Column) -> Column:
        horizontal_pos = state["falls"].bitwiseOR(
            bitwise_nor(diagonal_zero, state["rises"])
        )
        horizontal_neg = diagonal_zero.bitwiseAND(state["rises"])
        shifted_diagonal = shiftright(diagonal_zero, 1)
        return struct(
            horizontal_neg.bitwiseOR(
                bitwise_nor(shifted_diagonal, horizontal_pos)
            ).alias("rises"),
            shifted_diagonal.bitwiseAND(horizontal_pos).alias("falls"),
            (state["distance"] + 1 - getbit(diagonal_zero, length_diff + limit)).alias(
                "distance"
            ),
        )

    def advance(state: Column, column: Column) -> Column:
        new_state = let(
            compute_diagonal_zero(state, column), lambda bits: next_state(state, bits)
        )
        is_done = (state["distance"] > limit) | (column == char_count(text))
        return when(is_done, state).otherwise(new_state)

    above_diagonal_mask = lit((1 << limit) - 1).cast("long")
    initial_state = struct(
        band_mask.bitwiseXOR(above_diagonal_mask).alias("rises"),
        above_diagonal_mask.alias("falls"),
        F.abs(length_diff).alias("distance"),
    )
    return aggregate(sequence(lit(0), char_count(text)), initial_state, advance)[
        "distance"
    ]


def banded_levenshtein(left: Column, right: Column, limit: int) -> Column:
    """Return the Levenshtein distance of two ``to_code_points`` values, capped at ``limit + 1``."""
    if not 0 <= limit <= MAX_EDIT_DISTANCE:
        raise ValueError(f"The edit limit must be between 0 and {MAX_EDIT_DISTANCE}.")
    padding = lit(b"\xff" * _CHAR_BYTES * limit)
    length_diff = char_count(left) - char_count(right)
    distance = let(
        _strip_common_affixes(left, right),
        lambda stripped: let(
            concat(padding, stripped[0]),
            lambda pattern: _sweep_band(pattern, stripped[1], length_diff, limit),
        ),
    )
    return least(distance, lit(limit + 1))
