import random
from collections import Counter
from itertools import accumulate

import pytest

from feedgauge.llm.curriculum import (
    plan_curriculum,
    assign_round_robin_schedules,
    build_training_order,
)
from tests.llm.corpora import in_order, table

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def make_schedules_df(spark, **weights):
    return table(spark, weights.items(), "source string, weights array<double>")


def test_assigns_schedules_in_code_point_order_with_nulls_last(spark):
    docs = table(
        spark,
        [(0, "", source) for source in ["é", None, "b", "Z", "b", ""]],
        DOCUMENT_SCHEMA,
    )
    actual = dict(assign_round_robin_schedules(docs, [[5], [2], [1, 0]]).collect())
    assert actual == {"": [5], "Z": [2], "b": [1, 0], "é": [5], None: [2]}


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sources = ["tiny"] * 2 + ["small"] * 28 + ["large"] * 60 + ["unlisted"] * 10
    rows = [(i, "word " * 10, source) for i, source in enumerate(sources)] + [
        (100, None, "tiny")
    ]
    schedules_df = make_schedules_df(
        spark, tiny=[5.0], small=[2.0], large=[1.0], absent=[9.0]
    )
    plan = plan_curriculum(table(spark, rows, DOCUMENT_SCHEMA), schedules_df).collect()
    targets = {"tiny": 40, "small": 560, "large": 900, "unlisted": 0}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert {
        s: sum(row.taken for row in plan if row.source == s) for s in targets
    } == targets
    assert Counter(row.taken for row in plan if row.source == "large") == {
        10: 30,
        20: 30,
    }


def test_mix_follows_schedules_regardless_of_partitioning(spark):
    rng = random.Random(8)
    rows = [
        (i, "w " * rng.randint(1, 9), ["rising", "early"][i % 2]) for i in range(2_000)
    ]
    docs = table(spark, rows, DOCUMENT_SCHEMA)
    schedules_df = make_schedules_df(spark, rising=[0, 2], early=[4, 0, 0])
    plan = plan_curriculum(docs.union(docs.limit(50)), schedules_df)
    mix = build_training_order(plan).collect()
    assert [row.position for row in mix] == [0, *accumulate(row.size for row in mix)][
        :-1
    ]

    target = mix[0].target
    cumulative_words = Counter()
    for row in mix:
        cumulative_words[row.source] += row.size
        progress = (cumulative_words["rising"] / target) ** 0.5
        if progress > 0.2:
            expected_fraction = 1 - max(1 - 2 * progress, 0) ** 2
            assert cumulative_words["early"] / target == pytest.approx(
                expected_fraction, abs=0.01
            )
    repartitioned_plan = plan_curriculum(docs.repartition(7, "text"), schedules_df)
    assert in_order(repartitioned_plan, "positions") == in_order(
        plan.distinct(), "positions"
    )


def test_rejects_negative_weights(spark):
    with pytest.raises(Exception, match="not negative"):
        plan_curriculum(
            table(spark, [(0, "a", "web")], DOCUMENT_SCHEMA),
            make_schedules_df(spark, web=[1, -1]),
        )
