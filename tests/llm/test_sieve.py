import pytest
from pyspark.sql.functions import lit

from feedgauge.llm import sieve
from feedgauge.llm.corpus import store


@pytest.mark.parametrize(
    ("step", "max_pages", "most_passed"), [(50, 9, 6_000), (2, 1, 100_000)]
)
def test_prefilter_has_no_false_negatives_and_splits_rows_disjointly(
    spark, monkeypatch, step, max_pages, most_passed
):
    monkeypatch.setattr(sieve, "_MAX_PAGES", max_pages)
    df = spark.range(100_000).withColumns({"page": lit(-1), "bits": lit("mine")})
    prefilter = sieve.KeyPrefilter(store(spark.range(0, 100_000, step)))
    passed_ids, rejected_ids = (
        filter_fn(df, ["id"]).toArrow()["id"]
        for filter_fn in (prefilter.passed, prefilter.stopped)
    )
    assert (
        set(range(0, 100_000, step)) <= set(passed_ids.to_pylist())
        and len(passed_ids) <= most_passed
    )
    assert sorted(passed_ids.to_pylist() + rejected_ids.to_pylist()) == list(
        range(100_000)
    )
