"""Contract tests for all operators: empty input, nulls, duplicate rows and column collisions."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from feedgauge.llm.curriculum import plan_curriculum, assign_round_robin_schedules
from feedgauge.llm.decontamination import flag_contamination
from feedgauge.llm.jaccard_join import near_duplicate_groups
from feedgauge.llm.language_model import score_documents, train_language_model
from feedgauge.llm.licenses import scan_licenses
from feedgauge.llm.line_dedup import dedup_lines
from feedgauge.llm.pii import replace_pii
from feedgauge.llm.quality import evaluate_quality
from feedgauge.llm.queries import SOURCE_SCHEDULES, train_severity_model
from feedgauge.llm.substring_dedup import dedup_substrings
from feedgauge.llm.toxicity import score_toxicity
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    INTERNAL_COLUMN_NAMES,
    make_auxiliary_tables,
    table,
)


def _run_toxicity_scoring(docs):
    return score_toxicity(
        docs,
        train_severity_model(docs, make_auxiliary_tables(docs.sparkSession)["labels"]),
    )


# name -> (operator, output column, expected for the duplicate row, expected for the null-ID row)
OPERATORS = {
    "substrings": (dedup_substrings, "removed_spans", [], [(0, 116)]),
    "lines": (dedup_lines, "n_removed_lines", 0, 1),
    "groups": (near_duplicate_groups, "component_id", 1, 1),
    "scores": (
        lambda df: score_documents(df, train_language_model(df, passes=1)),
        "n_known",
        19,
        19,
    ),
    "licenses": (scan_licenses, "license_labels", ["mit"], ["mit"]),
    "mix": (
        lambda df: plan_curriculum(
            df, assign_round_robin_schedules(df, SOURCE_SCHEDULES)
        ),
        "size",
        18,
        18,
    ),
    "toxicity": (_run_toxicity_scoring, "is_toxic", False, False),
    "pii": (
        lambda df: replace_pii(df, b"key"),
        "surrogates",
        *[[(41, 55, "email")]] * 2,
    ),
    "leaks": (
        lambda df: flag_contamination(
            df, make_auxiliary_tables(df.sparkSession)["benchmark"]
        ),
        "n_hit",
        0,
        0,
    ),
    "quality": (lambda df: evaluate_quality(df, min_group=1), "kept", True, True),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    operator, column, *_ = OPERATORS[name]
    assert operator(table(spark, [], DOCUMENT_SCHEMA)).select(column).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_edge_case_rows_and_passthrough_columns(spark, name):
    operator, column, expected_for_duplicate, expected_for_null_id = OPERATORS[name]
    docs = table(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA)
    colliding_columns = {
        col_name: lit("mine") for col_name in (*INTERNAL_COLUMN_NAMES, column)
    }
    result_df = operator(docs.withColumns(colliding_columns))
    rows = result_df.collect()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert Counter(row[:5] for row in rows) == Counter(EDGE_CASE_ROWS)
    assert {row[col_name] for row in rows for col_name in INTERNAL_COLUMN_NAMES} == {
        "mine"
    }
    assert [row[column] for row in rows if row[:5] == EDGE_CASE_ROWS[0]] == [
        expected_for_duplicate
    ] * 2
    assert [row[column] for row in rows if row[:5] == EDGE_CASE_ROWS[2]] == [
        expected_for_null_id
    ]
