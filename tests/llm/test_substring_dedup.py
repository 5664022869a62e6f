import random
import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgauge.llm.arrays import lengths_to_offsets
from feedgauge.llm.lyndon_sort import build_suffix_arrays
from feedgauge.llm.substring_dedup import dedup_substrings
from tests.llm.corpora import documents, in_order, apply_char_edits, generate_text


def brute_force_substring_dedup(texts, window):
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        results.append(
            (
                len(data),
                spans,
                bytes(b for b, is_removed in zip(data, removed_mask) if not is_removed),
            )
        )
    return results


def run_dedup(spark, texts, **options):
    result = dedup_substrings(documents(spark, texts), **options)
    return in_order(result, "n_bytes", "removed_spans", "kept_bytes")


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from([0, 1, 255]), max_size=40).map(bytes), min_size=1)
)
def test_suffix_arrays_equal_sorted_suffixes(texts):
    data = b"".join(texts)
    offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
    expected = [
        position
        for start, end in pairwise(offsets)
        for position in sorted(range(start, end), key=lambda i: data[i:end])
    ]
    assert build_suffix_arrays(data, offsets).tolist() == expected


def test_duplicates_overlaps_and_boundaries_match_brute_force(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    texts = [
        None,
        "",
        "short",
        passage,
        passage,
        "a" * 99,
        "a" * 100,
        "a" * 350,
        "xy" * 200,
    ]
    texts += [
        f"{generate_text(rng, 20)} {apply_char_edits(rng, passage, 2)} {generate_text(rng, 9)}"
        for _ in range(150)
    ]
    texts += [
        long_text,
        apply_char_edits(rng, long_text, 40),
        long_text[:60],
        long_text[60:120],
        "\0" * 120 + "é" * 80,
    ]
    assert run_dedup(spark, texts) == brute_force_substring_dedup(texts, 100)


@pytest.mark.parametrize("shard_passages", [2, 64])
def test_splitting_oversized_shards_preserves_results(spark, shard_passages):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("aé", [4, 1], k=rng.randint(0, 90))) for _ in range(150)
    ]
    actual = run_dedup(spark, texts, window=20, shard_passages=shard_passages)
    assert actual == brute_force_substring_dedup(texts, 20)
