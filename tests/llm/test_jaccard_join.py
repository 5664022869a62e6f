import random
from itertools import combinations

import pytest

from feedgauge.llm import jaccard_join
from feedgauge.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from feedgauge.llm.shingle_sets import Similarity
from tests.llm.corpora import documents, in_order, generate_text, apply_word_edits


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[pos : pos + size])
        for pos in range(max(len(words) - size, 0) + 1)
        if words
    }


def brute_force_similar_pairs(sets, threshold_percent):
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(range(len(sets)), 2)
        if not sets[a].isdisjoint(sets[b])
        and 100 * len(sets[a] & sets[b]) >= threshold_percent * len(sets[a] | sets[b])
    }


def brute_force_clusters(texts):
    sets = [shingles(text, 5) for text in texts]
    labels = list(range(len(texts)))
    for a, b in brute_force_similar_pairs(sets, 75):
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return [
        (len(shingle_set), label, labels.count(label))
        for shingle_set, label in zip(sets, labels)
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    corpus = [None, "", " \n", "One two", "one\tTWO", "one two three", "É a", "é a"]
    corpus += ["a b c d e f g", "a b c d e f g h", "a b c d e f g x y"]
    for length in (12, 40, 90, 200, 5_000):
        base_text = generate_text(rng, length)
        corpus += [
            apply_word_edits(rng, base_text, rng.randint(0, 2 + length // 25))
            for _ in range(40)
        ]
    for _ in range(30):
        corpus.append(apply_word_edits(rng, corpus[-1][:900], 3))
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize("block_sets", [3, 1_024])
def test_groups_match_brute_force_for_any_tile_size(spark, texts, block_sets):
    groups_df = near_duplicate_groups(documents(spark, texts), block_sets=block_sets)
    actual = in_order(groups_df, "n_shingles", "component_id", "component_size")
    assert actual == brute_force_clusters(texts)


def test_finds_all_similar_pairs_of_distinct_sets(spark, texts):
    sets = [shingles(text, 3) for text in texts]
    canonical_ids = {
        i: sets.index(shingle_set) for i, shingle_set in enumerate(sets) if shingle_set
    }
    expected = {
        pair: similarity
        for pair, similarity in brute_force_similar_pairs(sets, 60).items()
        if all(canonical_ids[i] == i for i in pair)
    }
    pairs_df, members_df = find_similar_pairs(
        documents(spark, texts), Similarity(3, 60), block_sets=16
    )
    assert sorted(pairs_df.collect()) == sorted(
        (*pair, value) for pair, value in expected.items()
    )
    assert dict(members_df.collect()) == canonical_ids


def test_avoids_all_pairs_comparison_for_templated_documents(spark, monkeypatch):
    template = generate_text(random.Random(8), 200)
    suffix_lengths = [i % 4 * 20 + 3 for i in range(800)]
    texts = [
        template + "".join(f" {i}-{k}" for k in range(length))
        for i, length in enumerate(suffix_lengths)
    ]
    tiled_row_counts = []
    original_links = jaccard_join._JaccardSelfJoin._links

    def links_spy(join, tiled, spanning):
        tiled_row_counts.append(tiled.count())
        return original_links(join, tiled, spanning)

    monkeypatch.setattr(jaccard_join._JaccardSelfJoin, "_links", links_spy)
    groups_df = near_duplicate_groups(documents(spark, texts), block_sets=8)
    assert in_order(groups_df, "component_id") == [
        i * (length > 60) for i, length in enumerate(suffix_lengths)
    ]
    # Two bands and two tiles replicate each set 4 times, versus 200 if all blocks were paired.
    assert sum(tiled_row_counts) < 8 * len(texts)


def test_keeps_one_row_per_group_with_duplicate_input_rows(spark):
    docs = documents(
        spark, ["a b c d e f g", "a b c d e f g h", "other words", None, None]
    )
    deduped_df = drop_near_duplicates(docs.union(docs.filter("doc_id < 2")))
    assert deduped_df.columns == docs.columns
    assert in_order(deduped_df, "text") == ["a b c d e f g", "other words", None, None]
