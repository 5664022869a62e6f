"""Detect license text in documents using n-gram diagonal voting.

Word n-grams are hashed and joined to the template n-grams. Each hit votes for its *diagonal*,
the word offset at which the template would start. An insertion or deletion shifts later votes to
an adjacent diagonal, so nearby diagonals are merged. Candidate spans with enough votes are then
verified by word-level alignment with their template.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lag,
    lit,
    posexplode,
    sort_array,
    struct,
)

from feedgauge.llm import arrays
from feedgauge.llm.corpus import (
    DOC_KEY,
    annotate_documents,
    select_with_key,
    stored_alone,
    with_struct_fields,
)
from feedgauge.llm.license_templates import TEMPLATES, Template
from feedgauge.llm.text import ALPHANUMERIC, TextBatch, make_text_udf
from feedgauge.operators.common.joins import fits_broadcast
from feedgauge.session import create_parameter_df

# Shorter templates must match exactly, since related license names can differ by a single word.
_MIN_WORDS_FOR_EDITS = 10
_MATCHES_SCHEMA = (
    "n_words long, licenses array<struct<"
    "first_word: long, end_word: long, template: int, label: string, similarity: double>>"
)


class _CompiledTemplate(NamedTuple):
    label: str
    words: list[bytes]
    grams: list[int]
    max_edits: int


def _compile_template(
    template: Template, gram_words: int, min_similarity: float
) -> _CompiledTemplate:
    words = TextBatch.of(pa.array([template.text])).lower().words(ALPHANUMERIC)
    n_words = len(words.starts)
    if n_words < gram_words:
        raise ValueError(
            f"The template {template.text!r} has fewer than {gram_words} words."
        )
    max_edits = (
        int((1 - min_similarity) * n_words + 1e-9)
        if n_words >= _MIN_WORDS_FOR_EDITS
        else 0
    )
    ngrams = words.grams(gram_words)[0].view(np.int64).tolist()
    return _CompiledTemplate(
        template.label, words.spellings().to_pylist(), ngrams, max_edits
    )


def _diagonal_votes(
    docs: DataFrame, patterns: Sequence[_CompiledTemplate], gram_words: int
) -> DataFrame:
    def hash_ngrams(texts: TextBatch) -> list[pa.Array]:
        hashes, offsets = texts.lower().words(ALPHANUMERIC).grams(gram_words)
        return [arrays.to_list_array(hashes.view(np.int64), offsets)]

    entries = [
        (ngram, template_id, offset, len(pattern.grams), pattern.max_edits)
        for template_id, pattern in enumerate(patterns)
        for offset, ngram in enumerate(pattern.grams)
    ]
    spark = docs.sparkSession
    index = create_parameter_df(
        spark,
        entries,
        "gram long, template int, offset int, all_votes int, max_edits int",
    )
    if fits_broadcast(spark, len(entries), len(index.columns)):
        index = broadcast(index)
    ngrams = make_text_udf(hash_ngrams, "grams array<long>")("text")["grams"]
    return (
        select_with_key(docs, ngrams.alias("grams"))
        .select(*DOC_KEY, posexplode("grams").alias("position", "gram"))
        .join(index, "gram")
        .withColumn("diagonal", col("position") - col("offset"))
        .groupBy(*DOC_KEY, "template", "all_votes", "max_edits", "diagonal")
        .agg(count("*").alias("votes"))
    )


@stored_alone
def _find_candidate_spans(votes: DataFrame, gram_words: int) -> DataFrame:
    """Return each document's ``spans``: bands of diagonals with enough votes for a template.

    A diagonal that matches every template n-gram forms its own span. An edit removes at most
    ``gram_words`` votes, so the vote threshold never drops a match within ``max_edits``.
    """
    diagonal = col("diagonal")
    is_full = col("is_full")
    window = Window.partitionBy(*DOC_KEY, "template", "is_full").orderBy("diagonal")
    is_band_start = is_full | (diagonal - lag(diagonal).over(window) > col("max_edits"))
    return (
        votes.withColumn("is_full", col("votes") == col("all_votes"))
        .repartition(*DOC_KEY)
        .withColumn("opens_band", is_band_start)
        .withColumn("band", count_if("opens_band").over(window))
        .groupBy(*DOC_KEY, "template", "all_votes", "max_edits", "is_full", "band")
        .agg(
            F.sum("votes").alias("votes"),
            F.min(diagonal).alias("lowest"),
            F.max(diagonal).alias("highest"),
        )
        .filter(col("votes") >= col("all_votes") - gram_words * col("max_edits"))
        .groupBy(*DOC_KEY)
        .agg(collect_list(struct("template", "lowest", "highest")).alias("spans"))
    )


def find_best_alignment(
    template: Sequence[bytes], words: Sequence[bytes]
) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the span of ``words`` closest to ``template``."""
    edit_cost = len(words) + 1
    tokens = np.array(words, object)
    gap_costs = np.arange(edit_cost) * edit_cost
    # Each DP cell packs edits * edit_cost + span start, so a single minimum tracks both.
    dp_row = np.arange(edit_cost)
    for word in template:
        substitution_costs = dp_row[:-1] + edit_cost * (tokens != word)
        dp_row = dp_row + edit_cost
        np.minimum(dp_row[1:], substitution_costs, out=dp_row[1:])
        dp_row = np.minimum.accumulate(dp_row - gap_costs) + gap_costs
    end = int(dp_row.argmin())
    return *divmod(int(dp_row[end]), edit_cost), end


def _verify_spans(
    words: pa.Array, spans: list[dict], patterns: Sequence[_CompiledTemplate]
) -> list[tuple]:
    matches = set()
    for span in spans:
        pattern = patterns[span["template"]]
        template_length = len(pattern.words)
        max_edits = pattern.max_edits
        window_start = max(span["lowest"] - max_edits, 0)
        window_words = words[
            window_start : span["highest"] + template_length + max_edits
        ].to_pylist()
        edits, start, end = find_best_alignment(pattern.words, window_words)
        if edits <= max_edits:
            word_range = (window_start + start, window_start + end)
            matches.add(
                (
                    *word_range,
                    span["template"],
                    pattern.label,
                    1 - edits / template_length,
                )
            )
    return sorted(matches)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram_words: int = 3,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Add ``n_words``, the matched ``licenses``, their ``license_labels`` and ``license_score``.

    Each match has a half-open word range, the template's index and label, and a ``similarity``
    of ``1 - word edits / template length``. Templates shorter than ten words must match exactly.
    The score is the highest similarity, or 0 if nothing matches.
    """
    patterns = [
        _compile_template(template, gram_words, min_similarity)
        for template in templates
    ]

    def verify_batch(texts: TextBatch, spans: pa.Array) -> list:
        words = texts.lower().words(ALPHANUMERIC)
        tokens, offsets = words.spellings(), words.offsets
        matches = [
            (
                _verify_spans(tokens[offsets[i] : offsets[i + 1]], doc_spans, patterns)
                if doc_spans
                else []
            )
            for i, doc_spans in enumerate(spans.to_pylist())
        ]
        return [words.counts(), matches]

    def find_matches(candidates: Column) -> Column:
        return make_text_udf(verify_batch, _MATCHES_SCHEMA)("text", candidates["spans"])

    spans = _find_candidate_spans(
        _diagonal_votes(docs, patterns, gram_words), gram_words
    )
    summary = struct(
        sort_array(array_distinct("licenses.label")).alias("license_labels"),
        coalesce(array_max("licenses.similarity"), lit(0.0)).alias("license_score"),
    )
    return with_struct_fields(
        annotate_documents(docs, spans, find_matches, sparse=True), summary
    )
