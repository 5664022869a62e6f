import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgauge.llm.decontamination import (
    flag_contamination,
    get_longest_matches,
    find_verbatim_matches,
)
from feedgauge.llm.word_index import BREAK, STOP, find_maximal_matches
from tests.llm.corpora import (
    documents,
    in_order,
    generate_text,
    apply_word_edits,
    table,
)

ITEM_SCHEMA = "item_id long, text string"


def words_of(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(text, items):
    words = words_of(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = words_of(item_text)
        size = min(len(item_words), 10)
        ngrams = {
            item_words[pos : pos + size]
            for pos in range(len(item_words) - size + 1)
            if item_words
        }
        for pos in range(len(words)):
            if words[pos : pos + size] in ngrams:
                matched_positions.update(range(pos, pos + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids - {None}),
        bool(matched_positions),
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([BREAK, 1, 1, 1, 2, 2])),
    st.lists(st.sampled_from([STOP, 1, 1, 2])),
)
def test_finds_all_maximal_matches(shard, queries):
    shard = [*shard, BREAK]
    queries = [*queries, STOP]
    expected = []
    for shard_pos in range(len(shard)):
        for query_pos in range(len(queries)):
            length = 0
            while shard[shard_pos + length] == queries[query_pos + length]:
                length += 1
            if length >= 2 and shard[shard_pos - 1] != queries[query_pos - 1]:
                expected.append((shard_pos, query_pos, length))
    actual = find_maximal_matches(
        np.array(shard), np.array(queries), np.full(len(queries), 2)
    )
    assert (
        sorted((*pair, n) for *positions, n in actual for pair in zip(*positions))
        == expected
    )


@pytest.mark.parametrize("block_bytes", [1_500, 1 << 20])
def test_flags_match_brute_force_for_any_block_size(spark, block_bytes):
    rng = random.Random(10)
    passages = [generate_text(rng, rng.randint(8, 40)) for _ in range(15)]
    items = [
        *enumerate(passages),
        (3, passages[3]),
        (99, passages[4]),
        (None, "no id here"),
    ]
    items += [(20, None), (21, "?!"), (22, "Solo"), (23, "la " * 30)]
    texts = [
        apply_word_edits(
            rng, " ".join(rng.choices(passages, k=2)), rng.randint(0, 9)
        ).replace("ka", "KA")
        for _ in range(100)
    ]
    texts += [None, "", "no id", "here", "No, id: here", "la " * 9, "la-" * 200]
    texts += [generate_text(rng, 30_000) + " solo"]
    benchmark_df = table(spark, items, ITEM_SCHEMA)
    flagged_df = flag_contamination(
        documents(spark, texts), benchmark_df, block_bytes=block_bytes
    )
    actual = in_order(flagged_df, "n_words", "n_hit", "item_ids", "contaminated")
    assert actual == [brute_force_contamination(text, items) for text in texts]


def test_finds_longest_match_per_item_across_shards(spark):
    docs = documents(spark, ["x b c d", "x y b c d e z", "c d e f"])
    matches_df = find_verbatim_matches(
        docs, table(spark, [(7, "a b c d e f")], ITEM_SCHEMA), window=3
    )
    assert sorted(matches_df.collect()) == [
        (0, 7, 1, 1, 3),
        (1, 7, 2, 1, 4),
        (2, 7, 0, 2, 4),
    ]
    assert get_longest_matches(matches_df).collect() == [(7, 1, 2, 1, 4)]


def test_empty_benchmark_flags_nothing(spark):
    flagged_df = flag_contamination(
        documents(spark, ["some text"]), table(spark, [], ITEM_SCHEMA)
    )
    assert in_order(flagged_df, "n_words", "n_hit", "contaminated") == [(2, 0, False)]
