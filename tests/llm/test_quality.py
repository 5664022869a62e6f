import random
from collections import Counter

import numpy as np
import pytest

from feedgauge.llm.corpus import store
from feedgauge.llm.covariance import consistency_factor, fit_robust_covariance
from feedgauge.llm.quality import evaluate_quality
from tests.llm.corpora import documents, in_order, generate_text, table


def by_brute_force(text):
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    return (
        len(words),
        len(b"".join(words).decode()),
        sum(byte in b"#*$%&|<>" for byte in data),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_counts_and_heuristic_rules_match_brute_force(spark):
    rng = random.Random(11)
    parts = ["a ", "A ", "é𝄞 ", "a ", "\n", " \n", "#<|\t", " ", "\r\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 90))) for _ in range(300)]
    texts += [None, "", "a b c d e", "a b c d e", "x " * 6, generate_text(rng, 100_000)]
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    actual = in_order(evaluate_quality(documents(spark, texts)), *columns, "kept")
    assert [row[:-1] for row in actual] == [by_brute_force(text) for text in texts]
    assert not any(failed and kept for *_, failed, kept in actual)


def test_consistency_factor_matches_closed_form_in_two_dimensions():
    assert consistency_factor(0.75, 2) == pytest.approx(
        0.75 / (0.75 - 0.25 * np.log(4))
    )


def test_robust_covariance_matches_exact_concentration_steps_and_ignores_outliers(
    spark,
):
    rng = np.random.default_rng(12)
    inliers = rng.multivariate_normal([1, -2], [[1, 0.9], [0.9, 1]], 1_600)
    groups = [
        np.vstack([inliers, rng.normal([4, -5], 0.2, (400, 2))]),
        np.ones((40, 2)),
    ]
    rows = [
        (group_id, point.tolist())
        for group_id, group_points in enumerate(groups)
        for point in group_points
    ]
    points_df = store(table(spark, rows, "group long, point array<double>"))
    for estimate in fit_robust_covariance(
        points_df, [0.05, 0.05], tolerance=1e-4
    ).collect():
        group_points = groups[estimate.group]
        support = group_points[:1_600]
        for _ in range(50):
            scatter = consistency_factor(0.75, 2) * np.cov(
                support.T, ddof=0
            ) + 0.05**2 * np.eye(2)
            centered = group_points - support.mean(0)
            distances = (centered @ np.linalg.inv(scatter) * centered).sum(1)
            support = group_points[distances.argsort()[: len(group_points) * 3 // 4]]
        whitening = np.reshape(estimate.whitening, (2, 2))
        assert estimate.center == pytest.approx(support.mean(0), abs=0.02)
        assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(
            scatter, abs=0.03
        )


def test_detects_outliers_relative_to_document_source(spark):
    rng = random.Random(13)

    def generate_code():
        return generate_text(rng, 80).replace(" ", " <*> ", 40)

    records = [
        ("en", "blog", generate_text(rng, rng.randint(40, 400))) for _ in range(60)
    ]
    records += [(None, None, generate_code()) for _ in range(60)]
    records += [("de", f"small {i}", generate_text(rng, 90)) for i in range(40)]
    records += [
        ("xx", "alone", generate_code()),
        ("en", "blog", generate_code()),
        ("de", "smallest", generate_code()),
    ]
    rows = [(doc_id, *record) for doc_id, record in enumerate(records)]
    docs = table(spark, rows, "doc_id long, lang string, source string, text string")
    quality_df = evaluate_quality(docs)
    assert in_order(quality_df, "kept") == [True] * 161 + [False] * 2
    assert in_order(quality_df, "distance")[160] is None
