"""Test the corpus queries on the sample documents against pure-Python reference implementations."""

import hashlib
import math
import re
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col

from feedgauge.llm import cli, queries
from feedgauge.llm.entities import luhn_checksum
from tests.llm import (
    test_decontamination,
    test_jaccard_join,
    test_quality,
    test_substring_dedup,
)
from tests.llm.corpora import in_order
from tests.llm.test_decontamination import words_of
from tests.llm.test_language_model import tokens

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def read_rows(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def is_card_number(digits):
    return digits[0] in "23456" and luhn_checksum(digits) == 0


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def docs(sample_dir):
    return sorted(read_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"])


@pytest.fixture(scope="module")
def texts(docs):
    return [doc["text"] for doc in docs]


def test_repeated_substrings(spark, sample_dir, texts):
    result_df = queries.repeated_substrings(spark, sample_dir)
    assert in_order(result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256") == [
        (size, size - len(kept_bytes), len(spans), sha256(kept_bytes))
        for size, spans, kept_bytes in test_substring_dedup.brute_force_substring_dedup(
            texts, 100
        )
    ]


def test_language_model_scores(spark, sample_dir, docs, texts):
    holdout_mask = [zlib.crc32(str(doc["doc_id"]).encode()) % 10 == 0 for doc in docs]
    counts = Counter(
        t
        for text, held_out in zip(texts, holdout_mask)
        if not held_out
        for t in tokens(text)
    )
    total = counts.total()
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    result_df = queries.language_model_scores(spark, sample_dir)
    actual = in_order(
        result_df, *"held_out n_tokens n_known train_tokens base_score score".split()
    )
    for row, held_out, doc_tokens in zip(
        actual, holdout_mask, map(tokens, texts), strict=True
    ):
        base_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in doc_tokens
        )
        n_known = sum(token in counts for token in doc_tokens)
        assert row[:5] == (
            held_out,
            len(doc_tokens),
            n_known,
            total,
            pytest.approx(base_score),
        )
    assert (
        sum(
            score - base_score for held_out, *_, base_score, score in actual if held_out
        )
        > 0
    )


def test_license_report(spark, sample_dir, texts):
    def compute_expected(words):
        matches = [
            (pos, label)
            for phrase, label in zip(
                map(words_of, LICENSE_PHRASES), LICENSE_PHRASES.values()
            )
            for pos in range(len(words))
            if words[pos : pos + len(phrase)] == phrase
        ]
        starts = [pos for pos, _ in matches]
        labels = sorted({label for _, label in matches})
        start_bounds = min(starts, default=None), max(starts, default=None)
        return len(words), len(matches), *start_bounds, ",".join(labels)

    result_df = queries.license_report(spark, sample_dir)
    actual = in_order(
        result_df, "n_words", "n_base", "first_word", "last_word", "base_labels"
    )
    assert actual == [compute_expected(words_of(text)) for text in texts]
    assert any(row[1] for row in actual)


def test_source_mix(spark, sample_dir, docs):
    sizes = Counter()
    sampled_words = Counter()
    max_doc_sizes = Counter()
    mix_df = queries.source_mix(spark, sample_dir)
    actual = in_order(mix_df, "size", "source_size", "target", "taken")
    for doc, (size, *_, n_sampled) in zip(docs, actual, strict=True):
        assert size == len(tokens(doc["text"])) - 1 and n_sampled <= 2 * size
        sizes[doc["source"]] += size
        sampled_words[doc["source"]] += n_sampled
        max_doc_sizes[doc["source"]] = max(size, max_doc_sizes[doc["source"]])

    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while weights:
        scale = (1.5 * sizes.total() - sum(targets.values())) / sum(weights.values())
        capped_targets = {
            s: 2 * sizes[s]
            for s, weight in weights.items()
            if scale * weight > 2 * sizes[s]
        }
        targets |= capped_targets or {
            source: scale * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    for doc, row in zip(docs, actual):
        assert row[1:3] == (sizes[doc["source"]], pytest.approx(targets[doc["source"]]))
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )


def test_near_duplicates(spark, sample_dir, docs, texts):
    assert in_order(
        queries.near_duplicates(spark, sample_dir), "n_shingles", "component_id"
    ) == [
        (n_shingles, docs[canonical_index]["doc_id"])
        for n_shingles, canonical_index, _ in test_jaccard_join.brute_force_clusters(
            texts
        )
    ]


def test_benchmark_overlap(spark, sample_dir, texts):
    items = [
        (item["item_id"], item["text"]) for item in read_rows(sample_dir, "benchmark")
    ]
    result_df = queries.benchmark_overlap(spark, sample_dir)
    expected = (
        test_decontamination.brute_force_contamination(text, items) for text in texts
    )
    assert in_order(
        result_df, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    ) == [
        (
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(sorted(map(str, ids))).encode()),
            is_contaminated,
        )
        for n_words, n_hit, ids, is_contaminated in expected
    ]


def test_quality_counts(spark, sample_dir, texts):
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    actual = in_order(queries.quality_verdicts(spark, sample_dir), *columns)
    assert actual == list(map(test_quality.by_brute_force, texts))


def test_quality_verdicts_agree_with_unseen_labels(spark, data_root):
    labels_df = queries.read_table(spark, f"{data_root}/sf0.1", "labels")
    quality_df = queries.quality_verdicts(spark, f"{data_root}/sf0.1").filter(
        ~col("base_failed")
    )
    keep_rates_df = (
        quality_df.join(labels_df, "doc_id")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
    )
    keep_rates = dict(keep_rates_df.collect())
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.2, keep_rates


def test_pseudonymize_replaces_all_pii_and_secrets(
    spark, sample_dir, texts, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    pii_pattern = re.compile(
        r"\S+@\S+|\d{16}|(?:\d+\.){3}\d+|\(\d+\) \d+-\d+|AKIA\w+|[0-9a-f]{18,}"
    )
    cli.run_and_write(
        cli.COMMANDS, ["pseudonymize", f"--data={sample_dir}", f"--out={tmp_path}/a"]
    )
    results = in_order(spark.read.parquet(f"{tmp_path}/a"), "text")
    for before, after in zip(texts, results, strict=True):
        candidates = pii_pattern.findall(before or "")
        pii_values = [
            value
            for value in candidates
            if not value.isdigit() or is_card_number(value)
        ]
        assert (after != before) == bool(pii_values) and not any(
            value in after for value in pii_values
        )
