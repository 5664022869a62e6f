"""Word-level suffix array construction and binary search for one shard of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from feedgauge.llm import arrays

# Token ids are positive. In a shard, BREAK separates documents and replaces words that appear in
# no query. Each query ends with STOP. Neither sentinel ever matches.
BREAK, STOP = 0, -1


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return all word positions, sorted by their suffix up to the next ``BREAK``.

    Uses prefix doubling (Manber and Myers, 1993), re-sorting only the suffixes that are still tied.
    """
    positions = np.flatnonzero(tokens)
    run_starts, run_lengths = arrays.find_runs_from_changes(
        np.diff(positions) > 1, len(positions)
    )
    suffix_lengths = np.zeros(len(tokens), np.int32)
    suffix_lengths[positions] = (positions[run_starts] + run_lengths).repeat(
        run_lengths
    ) - positions

    suffix_array = np.empty(len(positions), np.int64)
    rank = np.zeros(len(tokens), np.int64)
    tied = positions
    slots = np.arange(len(positions))
    keys = tokens[positions]
    depth = 1
    while len(tied):
        sort_order = arrays.stable_argsort(keys)
        suffix_array[slots] = tied = tied[sort_order]
        run_starts, group_sizes = arrays.find_runs(keys[sort_order])
        rank[tied] = (slots[run_starts] + 1).repeat(group_sizes)
        still_tied = (group_sizes > 1).repeat(group_sizes) & (
            suffix_lengths[tied] >= depth
        )
        tied, slots = tied[still_tied], slots[still_tied]
        keys = rank[tied] * (len(positions) + 1) + rank[tied + depth]
        depth *= 2
    return suffix_array


def _lower_bound(
    tokens: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Return the first index in each ``suffix_array`` range whose token is at least the target."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        mid = (low[active] + high[active]) >> 1
        is_below = tokens[suffix_array[mid]] < targets[active]
        low[active[is_below]] = mid[is_below] + 1
        high[active[~is_below]] = mid[~is_below]
        active = active[low[active] < high[active]]
    return low


def find_maximal_matches(
    tokens: np.ndarray, queries: np.ndarray, min_lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield maximal exact matches as (positions in ``tokens``, positions in ``queries``, length).

    Each query suffix narrows its suffix array range one word at a time. Entries that leave the
    range match up to exactly that depth, and qualify if it reaches the suffix's ``min_lengths`` value.
    """
    suffix_array = build_suffix_array(tokens)
    suffixes = np.flatnonzero(queries != STOP)
    low = np.zeros_like(suffixes)
    high = np.full_like(suffixes, len(suffix_array))
    depth = 0
    while len(suffixes):
        targets = queries[suffixes + depth]
        next_low = _lower_bound(tokens[depth:], suffix_array, low, high, targets)
        next_high = _lower_bound(
            tokens[depth:], suffix_array, next_low, high, targets + 1
        )
        meets_min_length = depth >= min_lengths[suffixes]
        for start, end in ((low, next_low), (next_high, high)):
            counts = (end - start) * meets_min_length
            if counts.any():
                token_pos = suffix_array[arrays.concat_ranges(start, counts)]
                query_pos = suffixes.repeat(counts)
                is_maximal = tokens[token_pos - 1] != queries[query_pos - 1]
                yield token_pos[is_maximal], query_pos[is_maximal], depth
        is_active = next_low < next_high
        suffixes = suffixes[is_active]
        low = next_low[is_active]
        high = next_high[is_active]
        depth += 1
