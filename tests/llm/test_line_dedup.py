import random

import duckdb
import pytest
from pyspark.sql.functions import least, levenshtein, lit

from feedgauge.llm import line_dedup
from feedgauge.llm.edit_distance import banded_levenshtein, to_code_points
from feedgauge.llm.line_dedup import dedup_lines
from tests.llm.corpora import (
    documents,
    in_order,
    apply_char_edits,
    generate_text,
    table,
)


def brute_force_line_dedup(texts, max_edits, min_length):
    """Deduplicate lines by comparing all pairs. Texts must be ASCII, since DuckDB counts bytes."""
    lines = [line for text in texts for line in text.split("\n")]
    duplicate_indices = duckdb.execute(
        """
        WITH lines AS (SELECT unnest($1) AS line, unnest(range(len($1))) AS n)
        SELECT DISTINCT b.n FROM lines a, lines b
        WHERE a.n < b.n AND trim(a.line) <> '' AND trim(b.line) <> '' AND (a.line = b.line
            OR least(len(a.line), len(b.line)) >= $2 AND levenshtein(a.line, b.line) <= $3)
        """,
        [lines, min_length, max_edits],
    ).fetchall()
    keep_flags = iter([(i,) not in duplicate_indices for i in range(len(lines))])
    return [
        "\n".join(line for line in text.split("\n") if next(keep_flags))
        for text in texts
    ]


@pytest.mark.parametrize("limit", [0, 1, 2, 5])
def test_banded_levenshtein_matches_builtin_up_to_limit(spark, limit):
    rng = random.Random(limit)
    words = [
        "".join(rng.choices("ab𝄞", k=rng.choice([0, 1, 3, 8, 90])))
        for _ in range(2_000)
    ]
    rows = [
        (word, apply_char_edits(rng, word, rng.randint(0, limit + 3))) for word in words
    ]
    banded_distance = banded_levenshtein(
        to_code_points("a"), to_code_points("b"), limit
    )
    expected_distance = least(levenshtein("a", "b"), lit(limit + 1))
    assert (
        table(spark, rows, "a string, b string")
        .filter(banded_distance != expected_distance)
        .collect()
        == []
    )


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_oversized_buckets_match_brute_force(spark, monkeypatch, edits):
    monkeypatch.setattr(line_dedup, "_LINES_PER_TASK", 4)
    rng = random.Random(edits)
    base_lines = [
        "".join(rng.choices("abc", k=length)) for length in (2, 12, 13, 14, 25, 26, 80)
    ]
    texts = [
        "\n".join(
            apply_char_edits(rng, rng.choice(base_lines), rng.randint(0, 6), "abcd")
            for _ in range(5)
        )
        for _ in range(120)
    ]
    result_df = dedup_lines(documents(spark, texts), max_edits=edits, min_length=12)
    assert in_order(result_df, "kept_text") == brute_force_line_dedup(texts, edits, 12)


def test_avoids_all_pairs_comparison_for_templated_lines(spark, monkeypatch):
    rng = random.Random(5)
    codes = ["".join(rng.choices("0123456789abcdef", k=12)) for _ in range(900)]
    texts = [
        f"Thank you for shopping with us! Your order number is {code}" for code in codes
    ]
    texts += [apply_char_edits(rng, text, 2, "xyz") for text in texts[:100]]
    candidate_counts = []
    original_confirmed = line_dedup._confirmed

    def confirmed_spy(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_LINES_PER_TASK", 100)
    monkeypatch.setattr(line_dedup, "_confirmed", confirmed_spy)
    result_df = dedup_lines(documents(spark, texts))
    assert in_order(result_df, "kept_text") == brute_force_line_dedup(texts, 2, 20)
    assert sum(candidate_counts) < 10 * len(texts)


def test_handles_blank_short_and_very_long_lines(spark):
    long_line = generate_text(random.Random(0), 20_000)
    texts = [
        None,
        "",
        f"menu\n\n{long_line}\nmenu\n",
        f"menus\n \né{long_line[1:-1]}𝄞",
        f"xyz{long_line}",
        "menu",
    ]
    result_df = dedup_lines(documents(spark, texts))
    assert in_order(result_df, "n_lines", "n_removed_lines", "kept_text") == [
        (1, 0, None),
        (1, 0, ""),
        (5, 1, f"menu\n\n{long_line}\n"),
        (3, 1, "menus\n "),
        (1, 0, f"xyz{long_line}"),
        (1, 1, ""),
    ]
