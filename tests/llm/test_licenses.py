import random
import re

import pytest

from feedgauge.llm.license_templates import BASE_PHRASES, LICENSE_NOTICES, Template
from feedgauge.llm.licenses import find_best_alignment, scan_licenses
from tests.llm.corpora import documents, in_order, generate_text, apply_word_edits


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def min_edit_distance(template, words):
    row = [0] * (len(words) + 1)
    for i, template_word in enumerate(template, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(words):
            row.append(
                min(
                    prev_row[j] + (word != template_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def test_alignment_returns_edit_distance_and_span():
    assert find_best_alignment(b"a b c d".split(), b"x a b y c d z".split()) == (
        1,
        1,
        6,
    )


def test_finds_all_occurrences_of_short_phrases(spark):
    rng = random.Random(5)
    parts = [
        "CC",
        "by-NC",
        "cc by",
        "nc",
        "under the",
        "MIT\nlicense",
        "the mit",
        "ncé",
        "2.0",
    ]
    parts += ["Apache License, Version", "20"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(200)]
    texts += [
        None,
        "cc by",
        "nc",
        "cc by nc " * 500,
        generate_text(rng, 50_000) + " cc_by_nc",
    ]
    phrases = [words_of(template.text) for template in BASE_PHRASES]
    actual = in_order(
        scan_licenses(documents(spark, texts), BASE_PHRASES), "n_words", "licenses"
    )
    for words, (n_words, matches) in zip(map(words_of, texts), actual, strict=True):
        assert n_words == len(words)
        assert [(match.first_word, match.template) for match in matches] == [
            (pos, template_index)
            for pos in range(len(words))
            for template_index, phrase in enumerate(phrases)
            if words[pos : pos + len(phrase)] == phrase
        ]


def test_matches_edited_notices_only_within_edit_distance_threshold(spark):
    rng = random.Random(6)
    notice = LICENSE_NOTICES[3]
    template = words_of(notice.text)
    texts = [
        f"{generate_text(rng, i % 7)} {apply_word_edits(rng, notice.text, i % 14)} {generate_text(rng, i % 5)}"
        for i in range(280)
    ]
    similarities = [
        1 - min_edit_distance(template, words_of(text)) / len(template)
        for text in texts
    ]
    expected = [
        ([notice.label], value) if value >= 0.8 else ([], 0.0) for value in similarities
    ]
    scanned_df = scan_licenses(documents(spark, texts))
    assert in_order(scanned_df, "license_labels", "license_score") == expected


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(documents(spark, []), [Template("short", "public domain")])
