"""Executor-side operations on word shingle sets: signatures and comparison within a tile."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from feedgauge.llm.text import NON_SPACE, TextBatch, ngram_hashes

# Number of hash bits that index the shingle frequency table, which has one byte per slot.
FREQUENCY_TABLE_BITS = 22
_BITMAP_BITS_PER_SHINGLE = 4


class Similarity(NamedTuple):
    """A minimum Jaccard similarity, in ``percent``, over shingles of ``shingle_words`` words."""

    shingle_words: int = 5
    percent: int = 75

    def accepts(
        self, overlap: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * overlap >= self.percent * (size_sum - overlap)


def compute_shingle_sets(texts: TextBatch, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted distinct shingle hashes; a too-short text is a single shingle."""
    words = texts.lower().words(NON_SPACE)
    hashes = words.hashes()
    ngrams = ngram_hashes(hashes, shingle_words)

    def distinct_shingles(start: int, end: int) -> np.ndarray:
        if end - start < shingle_words:
            return ngram_hashes(hashes[start:end], max(end - start, 1))
        sorted_hashes = np.sort(ngrams[start : end - shingle_words + 1])
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]

    return [
        distinct_shingles(start, end) for start, end in pairwise(words.offsets.tolist())
    ]


def frequency_table_slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> (64 - FREQUENCY_TABLE_BITS)).view(np.int64)


def _build_bitmap(shingles: np.ndarray) -> bytes:
    """Set one bit per shingle. The width is a power of two, so it can fold to any smaller one."""
    bits = np.zeros(
        max(64, 1 << (_BITMAP_BITS_PER_SHINGLE * len(shingles)).bit_length()), bool
    )
    bits[shingles.view(np.int64) & (len(bits) - 1)] = True
    return np.packbits(bits).tobytes()


def _select_prefix_shingles(
    shingles: np.ndarray, percent: int, frequency_table: np.ndarray
) -> np.ndarray:
    """Return a prefix in global rarest-first order, long enough that similar sets' prefixes overlap."""
    sort_keys = (
        frequency_table[frequency_table_slots(shingles)].astype(np.uint64) << 58
        | shingles >> 6
    )
    return np.sort(sort_keys)[: len(shingles) * (100 - percent) // 100 + 1].view(
        np.int64
    )


def compute_signatures(
    texts: TextBatch, rule: Similarity, frequency_table: np.ndarray
) -> list[list]:
    """Return each text's shingle set size, 128-bit digest, prefix of rarest shingles and bitmap."""
    sets = compute_shingle_sets(texts, rule.shingle_words)
    return [
        [len(shingles) for shingles in sets],
        [hashlib.sha256(shingles).digest()[:16] for shingles in sets],
        [
            _select_prefix_shingles(shingles, rule.percent, frequency_table)
            for shingles in sets
        ],
        [_build_bitmap(shingles) for shingles in sets],
    ]


def _intersection_size(smaller: np.ndarray, larger: np.ndarray) -> int:
    return int(
        np.count_nonzero(
            larger.take(larger.searchsorted(smaller), mode="clip") == smaller
        )
    )


class Tile:
    """Shingle sets from two adjacent size bands, in ascending order of size.

    Only sets in ``residents`` can be the smaller side of a pair; other pairs are compared in
    other tiles. Sets with the same label are already known to be in one connected component.
    """

    def __init__(
        self,
        rule: Similarity,
        sizes: np.ndarray,
        bitmaps: Sequence[bytes],
        labels: np.ndarray,
        is_resident: np.ndarray,
    ) -> None:
        self.rule = rule
        self.sizes = sizes
        self.labels = labels.copy()
        self.residents = np.flatnonzero(is_resident).tolist()
        chunked_bitmaps = [
            np.frombuffer(b, np.uint64).reshape(-1, len(bitmaps[0]) // 8)
            for b in bitmaps
        ]
        self.bitmaps = np.array(
            [np.bitwise_or.reduce(chunks) for chunks in chunked_bitmaps]
        )

    def _candidates(self, member: int) -> np.ndarray:
        """Return later sets that may be similar; each differing bit implies an unshared shingle."""
        others = (
            member
            + 1
            + np.flatnonzero(self.labels[member + 1 :] != self.labels[member])
        )
        differing_bits = np.bitwise_count(self.bitmaps[others] ^ self.bitmaps[member])
        size_sum = self.sizes[others] + self.sizes[member]
        max_overlap = np.minimum(
            (size_sum - differing_bits.sum(1, np.int64)) // 2, self.sizes[member]
        )
        return others[self.rule.accepts(max_overlap, size_sum)]

    def contenders(self) -> np.ndarray:
        """Return a mask of the sets in at least one pair that passes the bitmap filter."""
        is_candidate = np.zeros(len(self.sizes), bool)
        for member in self.residents:
            if len(others := self._candidates(member)):
                is_candidate[others] = is_candidate[member] = True
                if is_candidate.all():
                    break
        return is_candidate

    def links(
        self, sets: Sequence[np.ndarray], spanning: bool
    ) -> Iterator[tuple[int, int, int]]:
        """Yield similar pairs and their overlap; if ``spanning``, only pairs that merge components."""
        labels = self.labels
        for member in self.residents:
            for other in self._candidates(member).tolist():
                if labels[other] == labels[member]:
                    continue
                overlap = _intersection_size(sets[member], sets[other])
                if self.rule.accepts(overlap, len(sets[member]) + len(sets[other])):
                    yield member, other, overlap
                    if spanning:
                        labels[labels == labels[other]] = labels[member]
