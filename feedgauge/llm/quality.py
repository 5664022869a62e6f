"""Document quality filtering: two fixed rules, plus outlier detection per language and source."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from feedgauge.llm import arrays
from feedgauge.llm.corpus import (
    DOC_KEY,
    annotate_documents,
    select_with_key,
    build_group_lookup,
    store,
    stored_alone,
)
from feedgauge.llm.covariance import fit_robust_covariance, squared_mahalanobis_distance
from feedgauge.llm.text import (
    NON_SPACE,
    TextBatch,
    WordSpans,
    byte_class,
    make_text_udf,
)
from feedgauge.operators.common.joins import join_lookup

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# The leading UTF-8 bytes of word characters, followed by the character classes that are counted.
_WORD_CHARS = byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")
_SYMBOLS = byte_class(rb"[#*$%&|<>]")
_CAPITALS = byte_class(rb"[A-Z]")
_DIGITS = byte_class(rb"[0-9]")
_NON_NEWLINE = byte_class(rb"[^\n]")

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_digits",
    "n_text_lines",
    "n_dup_lines",
    "n_repeat_words",
)
# Variance-stabilised feature expressions, each mapped to a minimum standard deviation that
# applies no matter how uniform a source is.
_FEATURE_SCALE_FLOORS = {
    "ln(n_words)": 0.7,
    "ln(word_chars / n_words)": 0.12,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.08,
    "asin(sqrt(n_digits / word_chars))": 0.12,
    "asin(sqrt(n_dup_lines / n_text_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}


def _flag_duplicates(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of hashes repeated within a text: all occurrences, and all but the first."""
    salted_hashes = hashes + arrays.offsets_to_parent_indices(offsets).view(np.uint64)
    order = salted_hashes.argsort()
    tie_indices = np.flatnonzero(np.diff(salted_hashes[order]) == 0)
    is_repeated, is_duplicate = np.zeros((2, len(hashes)), bool)
    is_repeated[order[tie_indices]] = is_duplicate[order[tie_indices + 1]] = True
    return is_repeated | is_duplicate, is_duplicate


def _line_counts(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    lines = words.texts.words(_NON_NEWLINE)
    first_words = words.starts.searchsorted(lines.starts)
    has_word = first_words < words.starts.searchsorted(lines.starts + lines.lengths)
    is_duplicate = _flag_duplicates(lines.hashes(), lines.offsets)[1]
    return arrays.segment_sums(has_word, lines.offsets), arrays.segment_sums(
        has_word & is_duplicate, lines.offsets
    )


def _count_repeated_words(words: WordSpans) -> np.ndarray:
    hashes, offsets = words.grams(REPEAT_WINDOW)
    repeat_starts = arrays.concat_ranges(words.offsets[:-1], np.diff(offsets))[
        _flag_duplicates(hashes, offsets)[0]
    ]
    covered = np.zeros(len(words.starts), bool)
    for shift in range(REPEAT_WINDOW):
        covered[repeat_starts + shift] = True
    return arrays.segment_sums(covered, words.offsets)


def _compute_text_counts(texts: TextBatch) -> list[np.ndarray]:
    words = texts.words(NON_SPACE)
    char_counts = [
        texts.tally(char_class)
        for char_class in (_WORD_CHARS, _SYMBOLS, _CAPITALS, _DIGITS)
    ]
    return [
        words.counts(),
        *char_counts,
        *_line_counts(words),
        _count_repeated_words(words),
    ]


def _group_key(*columns: str) -> Column:
    return xxhash64(to_json(struct(*columns), {"ignoreNullFields": "false"}))


def _build_feature_vectors(valid_docs: DataFrame, min_group: int) -> DataFrame:
    """Return each document's feature ``point`` and ``group``, pooling small sources by language."""
    size = col("count")
    group_key = when(size >= min_group, col("own_group")).otherwise(
        col("language_group")
    )
    sources = (
        valid_docs.groupBy("own_group", "language_group")
        .count()
        .withColumn("group", group_key)
    )
    large_groups = (
        sources.groupBy("group")
        .agg(F.sum(size).alias("count"))
        .filter(size >= min_group)
    )
    groups = store(
        sources.join(large_groups, "group", "left_semi").select("own_group", "group")
    )
    feature_vector = array(*map(expr, _FEATURE_SCALE_FLOORS)).alias("point")
    return store(
        join_lookup(valid_docs, build_group_lookup(groups), ["own_group"]).select(
            *DOC_KEY, "group", feature_vector
        )
    )


@stored_alone
def _compute_quality_results(
    docs: DataFrame, max_distance: float, support: float, min_group: int
) -> DataFrame:
    counts = make_text_udf(
        _compute_text_counts, ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    )("text")
    group_keys = struct(
        _group_key("lang", "source").alias("own_group"),
        _group_key("lang").alias("language_group"),
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    metrics = store(
        select_with_key(docs, group_keys.alias("peers"), counts.alias("counts"))
        .groupBy(*DOC_KEY, "counts")
        .agg(F.min("peers").alias("peers"))
        .select(*DOC_KEY, "peers.*", "counts.*")
        .withColumn("base_failed", base_failed)
    )
    features = _build_feature_vectors(
        metrics.filter(~col("base_failed") & (col("word_chars") > 0)), min_group
    )
    estimates = store(
        fit_robust_covariance(features, list(_FEATURE_SCALE_FLOORS.values()), support)
    )
    distances = join_lookup(features, build_group_lookup(estimates), ["group"]).select(
        *DOC_KEY,
        sqrt(squared_mahalanobis_distance(len(_FEATURE_SCALE_FLOORS))).alias(
            "distance"
        ),
    )
    passes_checks = ~col("base_failed") & (
        coalesce("distance", lit(0.0)) <= max_distance
    )
    results = metrics.join(distances, list(DOC_KEY), "left").withColumn(
        "kept", passes_checks
    )
    return results.drop("own_group", "language_group")


def evaluate_quality(
    docs: DataFrame,
    max_distance: float = 6.5,
    support: float = 0.75,
    min_group: int = 30,
) -> DataFrame:
    """Add the text statistics, ``base_failed``, the robust ``distance`` and ``kept``.

    A text fails the fixed rules if it is null, has fewer than 10 words, or has over 20% of its
    words in repeated 5-grams. The remaining documents are grouped by ``lang`` and ``source``
    (null counts as a value) and scored by Mahalanobis distance from the densest ``support``
    fraction of their group. Normally distributed data would exceed the default ``max_distance``
    about once in two million. Sources with fewer than ``min_group`` documents are pooled per
    language; if the pool is still too small, ``distance`` is null and the document is kept.
    """
    return annotate_documents(
        docs, _compute_quality_results(docs, max_distance, support, min_group)
    )
