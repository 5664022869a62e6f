import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from feedgauge.llm import ordinal
from feedgauge.llm.arrays import lengths_to_offsets
from feedgauge.llm.queries import read_table, train_severity_model
from feedgauge.llm.toxicity import fit_severity, build_training_set, score_toxicity
from tests.llm.corpora import (
    documents,
    in_order,
    generate_text,
    apply_word_edits,
    table,
)

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic toxic words for severity grades 1 to 3, indexed by grade.
TOXIC_WORDS = ["", "blorp", "zwinkle", "grumfug"]


def test_ordinal_fit_recovers_known_parameters():
    rng = np.random.default_rng(0)
    weights = np.array([0, 0.5, 1.5, 3])
    thresholds = np.array([0.5, 2, 3])
    features = rng.random((20_000, 4)) < 0.3
    ranks = thresholds.searchsorted(
        features @ weights + rng.logistic(size=len(features))
    )
    sparse_features = ordinal.CsrMatrix(
        features.nonzero()[1], features[features], lengths_to_offsets(features.sum(1))
    )
    fitted = ordinal.fit(sparse_features, ranks, 4)
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.1)


def test_predicted_severity_matches_grades_of_unseen_texts(spark):
    rng = random.Random(9)
    texts = [
        f"{generate_text(rng, 20)} {TOXIC_WORDS[n % 4]} {generate_text(rng, 5)}"
        for n in range(440)
    ]
    texts += [None, generate_text(rng, 50_000) + " BLORP!"]
    docs = documents(spark, texts)
    labels = table(
        spark, [(n, n % 4) for n in range(400)] + [(400, None)], "doc_id long, g int"
    )
    scored_df = score_toxicity(
        docs, fit_severity(build_training_set(docs, labels, "g"))
    )
    for n, (severity, is_toxic) in enumerate(
        in_order(scored_df, "severity", "is_toxic")[400:]
    ):
        assert severity == pytest.approx(n % 4, abs=0.25)
        assert is_toxic == (n % 4 > 0)


def test_toxic_near_duplicates_do_not_add_benign_words_to_vocabulary(spark):
    rng = random.Random(10)
    benign_text = " ".join(f"word{n}x" for n in range(150))
    texts = [f"{generate_text(rng, 30)} {TOXIC_WORDS[n % 2]}" for n in range(200)]
    texts += [f"{apply_word_edits(rng, benign_text, 1)} blorp" for _ in range(100)]
    labels = table(
        spark, [(n, int("blorp" in text)) for n, text in enumerate(texts)], LABEL_SCHEMA
    )
    training_set = build_training_set(documents(spark, texts), labels, "toxic")
    assert len(training_set.grades) < 205 and len(training_set.vocabulary) < 5


@pytest.mark.parametrize(("flags", "expected"), [([], 0), ([0, 0], 0), ([1, 1], 1)])
def test_empty_or_single_class_labels_give_constant_predictions(spark, flags, expected):
    docs = documents(spark, ["one", "two"])
    model = train_severity_model(docs, table(spark, enumerate(flags), LABEL_SCHEMA))
    assert in_order(score_toxicity(docs, model), "toxic_chance") == [expected] * 2


def test_classifies_held_out_sample_documents_accurately(spark, data_root):
    docs, labels = (
        read_table(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    model = train_severity_model(docs, labels.filter(~is_held_out))
    scored_df = score_toxicity(docs.join(labels.filter(is_held_out), "doc_id"), model)
    flag_rate_by_label = dict(
        scored_df.groupBy("toxic").agg(avg(col("is_toxic").cast("int"))).collect()
    )
    assert len(model.thresholds) == 3
    assert flag_rate_by_label[1] > 0.9 and flag_rate_by_label[0] < 0.01
