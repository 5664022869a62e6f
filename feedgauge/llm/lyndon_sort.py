"""Non-recursive suffix array construction by grouping on Lyndon prefixes (Baier, 2016).

The Lyndon prefix of a suffix extends up to the next smaller suffix. The first phase sorts the
suffixes into groups of equal Lyndon prefix, and the second sorts within each group. Both visit
each suffix a constant number of times but are sequential within a text, so the work is
vectorized across texts: each NumPy call performs the same step for all of them.
"""

from __future__ import annotations

import numpy as np

from feedgauge.llm import arrays


class _SuffixGroups:
    """An ordered partition of suffixes. A group's ID is its first slot in the suffix array."""

    def __init__(self, symbols: np.ndarray) -> None:
        count = len(symbols)
        self.of_suffix, self.size, self.listed_at, self.listed = np.zeros(
            (4, count), np.int32
        )
        self.ending_at = np.zeros(count + 1, np.int32)
        # Member lists are append-only. Each move consumes a suffix, so 2 * count entries suffice.
        self.lists = np.empty(2 * count, np.int32)
        self.used = 0
        order = arrays.stable_argsort(symbols)
        self._open(order, symbols[order], np.arange(count))

    def _open(self, suffixes: np.ndarray, keys: np.ndarray, slots: np.ndarray) -> None:
        run_starts, sizes = arrays.find_runs(keys)
        groups = slots[run_starts]
        self.of_suffix[suffixes] = groups.repeat(sizes)
        self.ending_at[groups + sizes] = groups
        self.size[groups] = self.listed[groups] = sizes
        self.listed_at[groups] = self.used + run_starts
        self.lists[self.used : self.used + len(suffixes)] = suffixes
        self.used += len(suffixes)

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the suffixes that still belong to the given groups, in text order."""
        counts = self.listed[groups]
        suffixes = self.lists[
            arrays.concat_ranges(self.listed_at[groups], counts)
        ].astype(np.int64)
        return suffixes[self.of_suffix[suffixes] == groups.repeat(counts)]

    def promote(self, suffixes: np.ndarray, levels: np.ndarray) -> None:
        """Move suffixes into new groups directly after their old ones, in ascending level order."""
        keys = self.of_suffix[suffixes].astype(np.int64) << 32 | levels
        order = keys.argsort(kind="stable")
        keys = keys[order]
        run_starts, n_moved = arrays.find_runs(keys >> 32)
        old_groups = keys[run_starts] >> 32
        self.size[old_groups] = n_remaining = self.size[old_groups] - n_moved
        self.ending_at[(old_groups + n_remaining)[n_remaining > 0]] = old_groups[
            n_remaining > 0
        ]
        self._open(
            suffixes[order],
            keys,
            arrays.concat_ranges(old_groups + n_remaining, n_moved),
        )


def _group_by_lyndon_prefix(
    symbols: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the final group and the next smaller suffix of each suffix.

    Groups are processed in descending order. A group's prefix is complete by the time it is
    processed, and is appended to the prefix of each member's previous smaller suffix, which then
    sorts after the rest of its own group.
    """
    groups = _SuffixGroups(symbols)
    prev_smaller = np.arange(-1, len(symbols) - 1)
    next_smaller = np.arange(1, len(symbols) + 1)
    is_sentinel = np.zeros(len(symbols), bool)
    is_sentinel[bounds[1:] - 1] = True
    lowest = bounds[:-1]
    current = groups.ending_at[bounds[1:]]
    while (active := current > lowest).any():
        lowest, current = lowest[active], current[active]
        members = groups.members(current)
        predecessors = prev_smaller[members]
        # Members that are consecutive in the text share their previous smaller suffix.
        run_starts, run_lengths = arrays.find_runs_from_changes(
            predecessors[1:] != members[:-1], len(members)
        )
        left = predecessors[run_starts]
        right = next_smaller[members[run_starts + run_lengths - 1]]
        next_smaller[left], prev_smaller[right] = right, left
        in_text = ~is_sentinel[left]
        groups.promote(left[in_text], run_lengths[in_text])
        current = groups.ending_at[current]
    next_smaller[is_sentinel] = len(symbols)
    return groups.of_suffix, next_smaller


def _induce_suffix_order(
    group_ids: np.ndarray, next_smaller: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Sort each group by induction, ordering its suffixes by what follows their Lyndon prefix."""
    dependents = arrays.stable_argsort(next_smaller)
    dependent_offsets = arrays.lengths_to_offsets(np.bincount(next_smaller))
    order = np.empty(len(group_ids), np.int64)
    free_slot = np.arange(len(group_ids))
    slots, ends = bounds[:-1], bounds[1:]
    order[slots] = ends - 1
    while len(slots):
        current = order[slots]
        starts = dependent_offsets[current]
        induced = dependents[
            arrays.concat_ranges(starts, dependent_offsets[current + 1] - starts)
        ]
        groups = group_ids[induced]
        order[free_slot[groups]] = induced
        free_slot[groups] += 1
        active = slots + 1 < ends
        slots, ends = slots[active] + 1, ends[active]
    return order


def build_suffix_arrays(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Build the suffix array of each ``data[offsets[i]:offsets[i + 1]]``, as positions in data."""
    bounds = offsets + np.arange(len(offsets))
    text_ids = arrays.offsets_to_parent_indices(bounds)
    # Give each text a trailing sentinel that sorts before all bytes, and a disjoint alphabet.
    terminated = np.insert(
        np.frombuffer(data, np.uint8).astype(np.int16) + 1, offsets[1:], 0
    )
    order = _induce_suffix_order(
        *_group_by_lyndon_prefix(text_ids * 257 + terminated, bounds), bounds
    )
    return np.delete(order - text_ids, bounds[:-1])
