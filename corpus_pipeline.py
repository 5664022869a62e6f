"""Five-stage pipeline that turns raw documents into an ordered training mix.

Each stage takes the Spark session, the previous stage's documents and the data directory, which
also contains ``labels`` and ``benchmark``. All stages but the last return ``DOCUMENT_COLUMNS``
and drop any other column. Empty input produces empty output. A document without text passes
every filter but contributes nothing to the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from feedgauge.llm.cli import run_and_write
from feedgauge.llm.corpus import store
from feedgauge.llm.curriculum import (
    plan_curriculum,
    assign_round_robin_schedules,
    build_training_order,
)
from feedgauge.llm.decontamination import drop_contaminated
from feedgauge.llm.jaccard_join import drop_near_duplicates
from feedgauge.llm.line_dedup import dedup_lines, is_blank
from feedgauge.llm.queries import SOURCE_SCHEDULES, read_table, train_severity_model
from feedgauge.llm.toxicity import score_toxicity

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are more likely toxic than not. Without labels, none are dropped."""
    model = train_severity_model(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).filter(~col("is_toxic")).select(DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines and drop any documents left blank as a result."""
    has_removed_lines = col("n_removed_lines") > 0
    n_chars = when(has_removed_lines, length("kept_text")).otherwise(col("n_chars"))
    return (
        dedup_lines(docs)
        .filter(~(has_removed_lines & is_blank(col("kept_text"))))
        .withColumns({"text": col("kept_text"), "n_chars": n_chars})
        .select(DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group and deduplicate repeated rows."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with benchmark text."""
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document use, in order, with ``size``, ``epoch`` and ``position``."""
    curriculum_df = plan_curriculum(
        docs, assign_round_robin_schedules(docs, SOURCE_SCHEDULES)
    )
    return build_training_order(
        curriculum_df.select(*DOCUMENT_COLUMNS, "size", "positions")
    )


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from ``documents``, writing intermediate results to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    run_and_write({"run": run})
