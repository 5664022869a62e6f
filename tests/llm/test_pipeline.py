from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from feedgauge.llm.corpus import store
from feedgauge.llm.queries import read_table
from tests.llm import test_decontamination, test_jaccard_join
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    INTERNAL_COLUMN_NAMES,
    make_auxiliary_tables,
    table,
)


@pytest.fixture
def side_dir(spark, tmp_path):
    for name, df in make_auxiliary_tables(spark).items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def run_stages(spark, docs, data_dir, extra_columns=()):
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        input_df = docs.select(
            "*", *(lit("mine").alias(name) for name in extra_columns)
        )
        docs = store(stage(spark, input_df, data_dir))
        yield docs.collect()


def test_each_stage_transforms_sample_data(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    non_toxic, line_deduped, doc_deduped, decontaminated, mix = run_stages(
        spark, docs, sample_dir
    )

    retained_ids = {row.doc_id for row in non_toxic}
    labels = read_table(spark, sample_dir, "labels").collect()
    assert {row.toxic for row in labels if row.doc_id not in retained_ids} == {1}

    line_counts = Counter(
        line for row in line_deduped for line in row.text.split("\n") if line.strip()
    )
    assert set(line_counts.values()) == {1}
    assert all(row.n_chars == len(row.text) > 0 for row in line_deduped)

    line_deduped.sort()
    clusters = test_jaccard_join.brute_force_clusters(
        [row.text for row in line_deduped]
    )
    assert set(doc_deduped) == {
        line_deduped[canonical_index] for _, canonical_index, _ in clusters
    }

    items = read_table(spark, sample_dir, "benchmark").collect()
    contaminated = {
        row
        for row in doc_deduped
        if test_decontamination.brute_force_contamination(row.text, items)[-1]
    }
    assert contaminated and set(decontaminated) == set(doc_deduped) - contaminated

    assert {row[:5] for row in mix} <= set(decontaminated)
    total_words = sum(len(row.text.split()) for row in decontaminated)
    assert sum(row.size for row in mix) == pytest.approx(1.5 * total_words, rel=0.02)


def test_toxicity_filter_has_low_error_rate(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    non_toxic_df = corpus_pipeline.remove_toxic_documents(spark, docs, data_dir)
    retained_ids, labels = {
        row.doc_id for row in non_toxic_df.select("doc_id").collect()
    }, labels.collect()
    assert sum(
        (row.doc_id in retained_ids) == bool(row.toxic) for row in labels
    ) < 0.02 * len(labels)


def test_all_stages_handle_edge_case_rows_and_column_collisions(spark, side_dir):
    colliding_columns = (
        *INTERNAL_COLUMN_NAMES,
        "is_toxic",
        "kept_text",
        "contaminated",
        "size",
        "positions",
    )
    results = run_stages(
        spark,
        table(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA),
        side_dir,
        colliding_columns,
    )
    *intermediate_results, mix = results
    assert [len(rows) for rows in intermediate_results] == [8, 7, 6, 5]
    assert {row.doc_id for row in mix} == {1, 4}


def test_empty_corpus_returns_empty_mix(spark, side_dir):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{side_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, side_dir).collect() == []
