import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from feedgauge.llm.arrays import lengths_to_offsets
from feedgauge.llm.hmm import Hmm
from feedgauge.llm.language_model import score_documents, train_language_model
from tests.llm.corpora import documents, in_order, generate_text

SEQUENCES = [[2], [0, 1, 1, 3, 2], [3, 3, 0], [1, 0, 2]]
SYMBOLS = np.concatenate(SEQUENCES)
OFFSETS = lengths_to_offsets(np.array([len(s) for s in SEQUENCES]))
SMALL_HMM = Hmm.from_counts(np.random.default_rng(0).random((8, 3)))


def compute_path_probabilities(sequence):
    return {
        path: SMALL_HMM.start[path[0]]
        * math.prod(SMALL_HMM.transition[state_pair] for state_pair in pairwise(path))
        * math.prod(SMALL_HMM.emission[sequence, path])
        for path in product(range(3), repeat=len(sequence))
    }


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def test_forward_algorithm_sums_over_all_paths():
    expected = [
        math.log10(sum(compute_path_probabilities(sequence).values()))
        for sequence in SEQUENCES
    ]
    assert SMALL_HMM.log10_likelihoods(SYMBOLS, OFFSETS) == pytest.approx(expected)


def test_expected_counts_match_brute_force():
    expected = np.zeros((8, 3))
    for sequence in SEQUENCES:
        path_probs = compute_path_probabilities(sequence)
        for path, probability in path_probs.items():
            rows = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(
                expected, (rows, path + path), probability / sum(path_probs.values())
            )
    assert SMALL_HMM.expected_counts(SYMBOLS, OFFSETS) == pytest.approx(expected)


def test_scores_match_reference_forward_algorithm(spark):
    rng = random.Random(3)
    train_texts = [generate_text(rng, rng.randint(0, 80)) for _ in range(60)] + [
        None,
        "KA\tka " + "x" * 99,
    ]
    texts = [*train_texts, "", "never seen Ka", generate_text(rng, 20_000)]
    model = train_language_model(
        documents(spark, train_texts),
        passes=2,
        symbols=10,
        lexicon_words=40,
        segment_tokens=16,
    )
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    symbol_ids = {None: 0} | {
        w: i + 2 for i, w in enumerate(model.lexicon.value["word"].to_pylist()[:8])
    }
    smoothed_rare_total = 0.1 + sum(
        count + 0.1 for word, count in counts.items() if word not in symbol_ids
    )

    def compute_expected(text):
        state_probs, score = model.hmm.start, 0.0
        for token in tokens(text):
            token_prob = (
                1
                if token in symbol_ids
                else (counts[token] + 0.1) / smoothed_rare_total
            )
            joint = (
                state_probs * model.hmm.emission[symbol_ids.get(token, 1)] * token_prob
            )
            score += math.log10(joint.sum())
            state_probs = joint / joint.sum() @ model.hmm.transition
        base_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens(text)
        )
        return (
            len(tokens(text)),
            sum(token in counts for token in tokens(text)),
            base_score,
            score,
        )

    scored_df = score_documents(documents(spark, texts), model)
    actual = in_order(scored_df, "n_tokens", "n_known", "base_score", "score")
    assert model.tokens == counts.total()
    assert np.array(actual) == pytest.approx(
        np.array([compute_expected(text) for text in texts])
    )


def test_empty_training_set_leaves_all_tokens_unknown_including_end_token(spark):
    model = train_language_model(documents(spark, []), passes=1)
    scored_df = score_documents(documents(spark, [None, "a b"]), model)
    assert in_order(scored_df, "n_tokens", "n_known", "base_score") == [
        (1, 0, 0),
        (3, 0, 0),
    ]


def test_hmm_outperforms_unigram_baseline_on_multilingual_corpus(spark):
    rng = random.Random(4)
    texts = [
        " ".join(f"{'abc'[i % 3]}{rng.randrange(20)}" for _ in range(100))
        for i in range(330)
    ]
    model = train_language_model(documents(spark, texts[30:]), passes=6)
    scores = in_order(
        score_documents(documents(spark, texts[:30]), model), "score", "base_score"
    )
    assert all(score > base_score + 30 for score, base_score in scores)
