"""Column expressions for the index and probe keys of an edit-distance join on lines.

If two lines are within ``t`` edits and one is split into ``t + 1`` segments, the other contains
one of those segments unchanged at nearly the same position (Li, Deng, Wang and Feng, 2011). This
holds for any choice of cut points. Lines are passed in as the output of ``to_code_points``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    log,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from feedgauge.llm.edit_distance import char_count, slice_chars


def _even_segment_bounds(length: Column, edits: int) -> list[Column]:
    return [(length * (i / (edits + 1))).cast("int") for i in range(edits + 2)]


def _segment_key(
    chars: Column, scope: Column, cuts: Sequence[Column], segment: int, shift: int
) -> Column:
    start, end = cuts[segment], cuts[segment + 1]
    return xxhash64(scope, lit(segment), slice_chars(chars, start + shift, end - start))


def _probe_shifts(length_diff: int, edits: int) -> list[tuple[int, int]]:
    """Return the (segment, shift) pairs to probe for a line ``length_diff`` characters shorter.

    Some unchanged segment ``n`` has at most ``n`` edits before it and ``edits - n`` after it,
    which bounds its shift from both ends of the line.
    """
    return [
        (n, shift)
        for n in range(edits + 1)
        for shift in range(
            max(-n, length_diff - (edits - n)), min(n, length_diff + (edits - n)) + 1
        )
    ]


def index_keys(chars: Column, edits: int) -> Column:
    """Return one index key per evenly sized segment of a line, scoped by line length."""
    length = char_count(chars)
    cuts = _even_segment_bounds(length, edits)
    return array(*(_segment_key(chars, length, cuts, n, 0) for n in range(edits + 1)))


def probe_keys(chars: Column, edits: int, length_diffs: Iterable[int]) -> Column:
    """Return the keys to look up for similar lines that are shorter by one of ``length_diffs``."""
    keys = []
    for length_diff in length_diffs:
        length = char_count(chars) - length_diff
        cuts = _even_segment_bounds(length, edits)
        keys += [
            _segment_key(chars, length, cuts, *segment_shift)
            for segment_shift in _probe_shifts(length_diff, edits)
        ]
    return array(*keys)


def refined_index_keys(
    chars: Column, bucket_key: Column, cuts: Column, edits: int
) -> Column:
    """Return index keys scoped by ``bucket_key``, using that bucket's ``cuts``."""
    return array(
        *(_segment_key(chars, bucket_key, cuts, n, 0) for n in range(edits + 1))
    )


def refined_probe_keys(
    chars: Column, bucket_key: Column, cuts: Column, edits: int
) -> Column:
    """Return probe keys scoped by ``bucket_key``. The last cut is the bucket's line length."""

    def keys_for_length_diff(length_diff: int) -> Column:
        keys = (
            _segment_key(chars, bucket_key, cuts, *segment_shift)
            for segment_shift in _probe_shifts(length_diff, edits)
        )
        return when(char_count(chars) - cuts[edits + 1] == length_diff, array(*keys))

    return coalesce(*map(keys_for_length_diff, range(-edits, edits + 1)))


def compute_entropy_balanced_cuts(lines: DataFrame, edits: int) -> DataFrame:
    """Compute ``cuts`` per ``key`` that split its equal-length ``chars`` evenly by entropy.

    The ``variety`` column is a position's collision entropy: the negative log probability that
    two lines have the same character there. Lines generated from one template are therefore cut
    within their variable parts.
    """
    position = col("position")
    count = col("count")
    entropy = col("variety")
    bucket_window = Window.partitionBy("key")
    midpoint_entropy = (
        F.sum(entropy).over(bucket_window.orderBy(position)) - entropy / 2
    )
    inner_cuts = (count_if(col("share") < i / (edits + 1)) for i in range(1, edits + 1))
    return (
        lines.withColumn("position", explode(sequence(lit(0), char_count("chars") - 1)))
        .groupBy("key", position, slice_chars(col("chars"), position, 1))
        .count()
        .groupBy("key", position)
        .agg(log(F.sum(count) ** 2 / F.sum(count * count)).alias("variety"))
        .withColumn(
            "share", try_divide(midpoint_entropy, F.sum(entropy).over(bucket_window))
        )
        .groupBy("key")
        .agg(array(lit(0), *inner_cuts, F.count("*")).cast("array<int>").alias("cuts"))
    )
