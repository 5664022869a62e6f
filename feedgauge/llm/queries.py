"""Queries that run each corpus operator with standard settings on a data directory's tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from feedgauge.llm.curriculum import plan_curriculum, assign_round_robin_schedules
from feedgauge.llm.decontamination import flag_contamination
from feedgauge.llm.jaccard_join import near_duplicate_groups
from feedgauge.llm.language_model import score_documents, train_language_model
from feedgauge.llm.license_templates import BASE_PHRASES
from feedgauge.llm.licenses import scan_licenses
from feedgauge.llm.line_dedup import dedup_lines
from feedgauge.llm.pii import replace_pii
from feedgauge.llm.quality import evaluate_quality
from feedgauge.llm.substring_dedup import dedup_substrings
from feedgauge.llm.toxicity import (
    SeverityModel,
    fit_severity,
    build_training_set,
    score_toxicity,
)

SURROGATE_KEY_SETTING = "spark.feedgauge.surrogateSecret"
# For demos only: anyone who knows the key can test guesses at the original values.
_DEMO_SURROGATE_KEY = "trial"

# Source weights at the start and end of training. They average 5, 2 and 1: the highest weight
# increases as training progresses, and the lowest decreases.
SOURCE_SCHEDULES = ((2.5, 7.5), (2.0, 2.0), (1.5, 0.5))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_severity_model(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Train a four-grade severity model from binary ``toxic`` labels."""
    return fit_severity(build_training_set(docs, labels, "toxic").graded_by_intensity())


def _join_sorted_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values.cast("array<string>"))), ",")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing previously seen 100-byte substrings."""
    return dedup_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on a 90% split of the corpus."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 10 == 0
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", coalesce(held_out, lit(True)))
    model = train_language_model(docs.filter(~col("held_out")))
    return score_documents(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions of the three base phrases and all license labels per document."""
    base_matches = F.filter(
        "licenses", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        _join_sorted_distinct(base_matches["label"]).alias("base_labels"),
        _join_sorted_distinct(col("license_labels")).alias("labels"),
        col("license_score").alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in a mix of 150% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return plan_curriculum(
        docs, assign_round_robin_schedules(docs, SOURCE_SCHEDULES)
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        array_min("positions").alias("first_position"),
        array_max("positions").alias("last_position"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity with a model trained on the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = train_severity_model(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", "severity", "toxic_chance", "is_toxic"
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII and secrets replaced by surrogates."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_SURROGATE_KEY).encode()
    return replace_pii(read_table(spark, data_dir, "documents"), key).select(
        "doc_id",
        col("safe_text").alias("text"),
        size("surrogates").cast("long").alias("n_replaced"),
        _join_sorted_distinct(col("surrogates.kind")).alias("kinds"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 75% Jaccard similarity of 5-word shingles."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words and benchmark items matched by 10-gram overlap for each document."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_join_sorted_distinct(col("item_ids")), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and outlier check."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without the lines that are within two edits of an earlier line."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_removed_lines", col("kept_text").alias("text")
    )
