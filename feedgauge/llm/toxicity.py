"""Toxicity severity scoring using ordinal regression on bag-of-words features.

A *term* is a word or a word prefix, which covers inflected forms. Each term yields two features:
presence, for words that are offensive in any context, and density, for words that are harmless
in occasional use. Features can only raise the score.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log,
    posexplode,
    xxhash64,
)

from feedgauge.llm import arrays, ordinal
from feedgauge.llm.corpus import store, with_struct_fields
from feedgauge.llm.ordinal import CsrMatrix
from feedgauge.llm.shingle_sets import Similarity, compute_shingle_sets
from feedgauge.llm.text import ALPHANUMERIC, TextBatch, make_text_udf
from feedgauge.session import delete_staged

_STEM_BYTES = (4, 6, 8)
# Density is log1p of a term's count per this many terms, scaled to reach 1 at one term in twenty.
# Regularization therefore tends to prefer presence when both explain the labels equally well.
_DENSITY_UNIT = 400
_DENSITY_SCALE = np.log1p(_DENSITY_UNIT / 20)
# Minimum likelihood-ratio statistic for a candidate term (a p-value of about 1e-4).
_MIN_G_STATISTIC = 15
# Labelled texts are near-duplicates if they share a shingle among this many with the lowest hashes.
_SKETCH_SHINGLES = 4
# A feature is an abuse marker if at least this fraction of the examples that have it are flagged.
_MARKER_PRECISION = 0.9


def _hash_terms(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of every word and its stems, and their per-text offsets."""
    words = texts.lower().words(ALPHANUMERIC)
    term_counts = 1 + np.searchsorted(_STEM_BYTES, words.lengths)
    term_offsets = arrays.lengths_to_offsets(term_counts)
    lengths = words.lengths.repeat(term_counts)
    for stem_idx, stem_length in enumerate(_STEM_BYTES):
        lengths[term_offsets[:-1][words.lengths > stem_length] + stem_idx] = stem_length
    hashes = words.texts.hashes(words.starts.repeat(term_counts), lengths)
    return hashes.view(np.int64), term_offsets[words.offsets]


def _distinct_terms(texts: TextBatch) -> list[list]:
    """Return two lists per text: its distinct terms, and those that are both repeated and dense."""

    def get_term_lists(hashes: np.ndarray) -> list[np.ndarray]:
        terms, counts = np.unique(hashes, return_counts=True)
        return [terms, terms[(counts > 1) & (_DENSITY_UNIT * counts >= len(hashes))]]

    hashes, offsets = _hash_terms(texts)
    return [[get_term_lists(hashes[start:end]) for start, end in pairwise(offsets)]]


def _extract_features(texts: TextBatch, vocabulary: np.ndarray) -> CsrMatrix:
    """Build one row per text, with term ``n``'s presence in column ``2n`` and density in ``2n + 1``."""
    hashes, offsets = _hash_terms(texts)
    vocab_idx = pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
    matches = np.flatnonzero(vocab_idx >= 0)
    pairs = (offsets.searchsorted(matches, "right") - 1) << 32 | vocab_idx[matches]
    pairs, counts = np.unique(pairs, return_counts=True)
    text_idx = pairs >> 32
    term_idx = pairs & 0xFFFFFFFF
    density = (
        np.log1p(_DENSITY_UNIT * counts / np.diff(offsets)[text_idx]) / _DENSITY_SCALE
    )
    return CsrMatrix(
        np.column_stack([2 * term_idx, 2 * term_idx + 1]).ravel(),
        np.column_stack([np.ones(len(term_idx)), density]).ravel(),
        2 * text_idx.searchsorted(np.arange(len(offsets))),
    )


class TrainingSet(NamedTuple):
    """Labelled texts, each encoded as a sparse feature row over ``vocabulary``."""

    vocabulary: np.ndarray
    rows: CsrMatrix
    grades: np.ndarray

    def graded_by_intensity(self, levels: int = 3) -> TrainingSet:
        """Derive ordinal grades from binary labels when no manual grades are available.

        Unflagged texts keep grade 0. Flagged texts are binned into quantiles 1 to ``levels`` by
        the sum of their marker features, which rarely occur in unflagged texts.
        """
        is_flagged = self.grades > 0
        if not is_flagged.any():
            return self
        flagged_counts = np.bincount(
            self.rows.columns,
            is_flagged[arrays.offsets_to_parent_indices(self.rows.offsets)],
        )
        marker_scores = self.rows.times(
            flagged_counts >= _MARKER_PRECISION * np.bincount(self.rows.columns)
        )
        bin_edges = np.quantile(
            marker_scores[is_flagged], np.arange(1, levels) / levels
        )
        return self._replace(
            grades=is_flagged * (1 + bin_edges.searchsorted(marker_scores))
        )


class SeverityModel(NamedTuple):
    """One weight per ``vocabulary`` feature, and one threshold between consecutive ``grades``."""

    vocabulary: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def predict(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's expected grade and its probability of a grade above 0."""
        scores = _extract_features(texts, self.vocabulary).times(self.weights)
        grade_probs = -np.diff(
            ordinal.exceedance_probabilities(scores, self.thresholds),
            prepend=1,
            append=0,
        )
        return grade_probs @ self.grades, grade_probs @ (self.grades > 0)


def _deduplicate_examples(labelled: DataFrame) -> DataFrame:
    """Drop near-duplicates within each grade, so often-copied texts do not bias term selection."""

    def compute_sketches(texts: TextBatch) -> list[list[np.ndarray]]:
        shingle_sets = compute_shingle_sets(texts, Similarity().shingle_words)
        return [
            [
                np.resize(shingles.view(np.int64), _SKETCH_SHINGLES)
                for shingles in shingle_sets
            ]
        ]

    text_hash = xxhash64("text")
    sketch = make_text_udf(compute_sketches, "lowest array<long>")("text")
    representatives = (
        labelled.select(
            "grade", text_hash.alias("name"), sketch["lowest"].alias("sketch")
        )
        .select("grade", "name", posexplode("sketch").alias("rank", "shingle"))
        .groupBy("grade", "rank", "shingle")
        .agg(F.min("name").alias("name"))
        .groupBy("name")
        .count()
        .filter(col("count") == _SKETCH_SHINGLES)
    )
    return labelled.join(
        broadcast(store(representatives)), text_hash == col("name"), "left_semi"
    )


def _select_discriminative_terms(labelled: DataFrame, max_terms: int) -> np.ndarray:
    """Select terms whose presence or dense use is overrepresented above the lowest grade (G-test)."""
    counts_by_grade = dict(labelled.groupBy("grade").count().collect())
    if len(counts_by_grade) < 2:
        return np.zeros(0, np.int64)
    min_grade = min(counts_by_grade)
    min_grade_fraction = counts_by_grade[min_grade] / sum(counts_by_grade.values())
    text_count = col("texts")
    min_grade_count = col("mild")

    def g_component(observed: Column, expected_fraction: float) -> Column:
        return (
            2
            * observed
            * log(greatest(observed, lit(1)) / (text_count * expected_fraction))
        )

    g_statistic = g_component(min_grade_count, min_grade_fraction) + g_component(
        text_count - min_grade_count, 1 - min_grade_fraction
    )
    hashes = make_text_udf(_distinct_terms, "hashes array<array<long>>")("text")[
        "hashes"
    ]
    top_terms = (
        labelled.select("grade", hashes.alias("hashes"))
        .select("grade", posexplode("hashes").alias("use", "terms"))
        .select("grade", "use", explode("terms").alias("term"))
        .groupBy("use", "term")
        .agg(
            count("*").alias("texts"), count_if(col("grade") == min_grade).alias("mild")
        )
        .filter(
            (min_grade_count < text_count * min_grade_fraction)
            & (g_statistic >= _MIN_G_STATISTIC)
        )
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
    )
    return np.unique(np.array([row.term for row in top_terms.collect()], np.int64))


def build_training_set(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str,
    max_examples: int = 20_000,
    max_terms: int = 2_048,
) -> TrainingSet:
    """Build a training set from ``labels``, where ``grade_col`` is 0 for harmless documents.

    To bound memory during fitting, uses at most ``max_examples`` labels, sampled by hash, and the
    ``max_terms`` terms most strongly associated with higher grades. Null grades are dropped.
    Exact duplicates count once with their highest grade, and near-duplicates once per grade.
    """
    sampled_labels = (
        labels.select("doc_id", col(grade_col).cast("int").alias("grade"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    sampled_texts = store(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("grade").alias("grade"))
    )
    labelled = _deduplicate_examples(sampled_texts)
    vocabulary = _select_discriminative_terms(labelled, max_terms)

    def featurize(texts: TextBatch) -> list[pa.Array]:
        columns, values, offsets = _extract_features(texts, vocabulary)
        return [
            arrays.to_list_array(columns, offsets),
            arrays.to_list_array(values, offsets),
        ]

    features = make_text_udf(featurize, "columns array<long>, values array<double>")(
        "text"
    )
    table = (
        with_struct_fields(labelled, features)
        .withColumn("text", xxhash64("text"))
        .toArrow()
    )
    table = table.sort_by("text")
    delete_staged(sampled_texts)
    columns, offsets = arrays.flatten_list_array(table["columns"].combine_chunks())
    feature_matrix = CsrMatrix(
        columns.to_numpy(), pc.list_flatten(table["values"]).to_numpy(), offsets
    )
    return TrainingSet(vocabulary, feature_matrix, table["grade"].to_numpy())


def fit_severity(training_set: TrainingSet) -> SeverityModel:
    """Fit the ordinal regression. With one grade it always predicts that grade; with none, 0."""
    grades, ranks = np.unique(training_set.grades, return_inverse=True)
    vocabulary = training_set.vocabulary
    weights, thresholds = ordinal.fit(training_set.rows, ranks, 2 * len(vocabulary))
    is_active = weights.reshape(-1, 2).any(1)
    grades = grades.astype(float) if len(grades) else np.zeros(1)
    return SeverityModel(
        vocabulary[is_active], weights[is_active.repeat(2)], grades, thresholds
    )


def score_toxicity(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Add expected ``severity``, ``toxic_chance`` (probability of a grade above 0) and ``is_toxic``.

    ``is_toxic`` is true when the probability exceeds ``threshold``. A text without words gets the
    lowest scores the model can produce. No shuffle is required.
    """

    def score_batch(texts: TextBatch) -> list[np.ndarray]:
        severity, probability = model.predict(texts)
        return [severity, probability, probability > threshold]

    schema = "severity double, toxic_chance double, is_toxic boolean"
    return with_struct_fields(docs, make_text_udf(score_batch, schema)("text"))
