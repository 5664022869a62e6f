"""Small test corpora and helpers for building them. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from feedgauge.session import create_parameter_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_SYLLABLES = "ka lo mi ne su ta ré vo ßa de pi ju".split()

_SAMPLE_TEXT = (
    "Released under the MIT License. Write to jo@example.com with any question about these "
    "short and rather dull remarks."
)

EDGE_CASE_ROWS = [
    (1, _SAMPLE_TEXT, "en", "web", 116),
    (1, _SAMPLE_TEXT, "en", "web", 116),
    (None, _SAMPLE_TEXT, None, None, None),
    (1, "a leaked question", "en", None, 17),
    (2, None, None, "web", None),
    (3, "", "", "", 0),
    (4, "long " * 100_000 + "x" * 600_000, "en", "web", 1_100_000),
    (None, None, None, None, None),
]
# Intermediate column names used by the operators, plus one that requires quoting.
INTERNAL_COLUMN_NAMES = (
    "doc",
    "variant",
    "start",
    "bytes",
    "line",
    "lines",
    "numbers",
    "key",
    "row",
    "set",
    "label",
    "count",
    "group",
    "weight",
    "weights",
    "grade",
    "position",
    "epoch",
    "value",
    "kind",
    "a.b c",
)


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_word_edits(rng: random.Random, text: str, max_edits: int) -> str:
    """Apply up to ``max_edits`` random word substitutions, deletions or insertions."""
    words = text.split(" ")
    for _ in range(max_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def apply_char_edits(
    rng: random.Random, text: str, max_edits: int, alphabet: str = "abé𝄞 "
) -> str:
    """Apply up to ``max_edits`` random character substitutions, deletions or insertions."""
    for _ in range(max_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with three partitions and sequential IDs starting at 0."""
    rows = [
        (doc_id, text, "en", "web", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, rows, DOCUMENT_SCHEMA)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return create_parameter_df(spark, rows, schema).repartition(3)


def in_order(df: DataFrame, *columns: str) -> list:
    """Collect the given columns sorted by ``doc_id``, as tuples or, for one column, scalars."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def make_auxiliary_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Create the labels and benchmark tables for ``EDGE_CASE_ROWS``."""
    labels = [(1, 0), (1, 0), (2, None), (None, 1), (4, 0), (77, 1)]
    items = [(0, "Leaked question?"), (1, None)]
    return {
        "labels": table(spark, labels, "doc_id long, toxic int"),
        "benchmark": table(spark, items, "item_id long, text string"),
    }
