"""Tests that compare column expressions with closed-form results and independent libraries."""

import math
import random
import struct
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedgauge import Period
from feedgauge.functions import distributions, measures, times
from feedgauge.functions.hashing import hash_bucket
from feedgauge.session import create_parameter_df
from tests.comparing import collect_records, settings


def evaluate_column(spark, column, rows, schema="x DOUBLE"):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row["y"]
        for row in collect_records(
            create_parameter_df(spark, rows, schema).select(column.alias("y"))
        )
    ]


@pytest.mark.parametrize(
    ("kind", "layout", "bits"), [("BIGINT", "<q", 63), ("INT", "<i", 31)]
)
@pytest.mark.parametrize("buckets", [50, 7])
def test_hash_bucket_matches_standard_xxh64(spark, kind, layout, bits, buckets):
    rng = random.Random(0)
    ids = [
        *range(6),
        -(2**bits),
        2**bits - 1,
        *(rng.randrange(-(2**bits), 2**bits) for _ in range(300)),
    ]
    expected = [
        xxhash.xxh64_intdigest(struct.pack(layout, value)) % buckets for value in ids
    ]
    actual = evaluate_column(
        spark, hash_bucket("x", buckets), [*ids, None], f"x {kind}"
    )
    assert actual == [*expected, None]


def test_student_t_p_value_matches_closed_forms(spark):
    t_values = [0.0, 1e-4, -0.5, 1.0, 2.0, -9.0]
    closed_forms = {
        1.0: lambda t: 1 - 2 * math.atan(t) / math.pi,
        2.0: lambda t: 1 - t / math.sqrt(2 + t * t),
        1e9: lambda t: math.erfc(t / math.sqrt(2)),
    }
    p_value = distributions.student_t_two_sided_p_value(col("t"), col("df"))
    cases = [(t, dof) for t in t_values for dof in closed_forms]
    expected = [closed_forms[dof](abs(t)) for t, dof in cases]
    assert evaluate_column(
        spark, p_value, cases, "t DOUBLE, df DOUBLE"
    ) == pytest.approx(expected, rel=1e-5)
    assert evaluate_column(spark, p_value, [(None, None)], "t DOUBLE, df DOUBLE") == [
        None
    ]


def test_special_functions_match_math_module(spark):
    x = col("x")
    values = [1e-9, 0.1, 1.0, 2.5, 30.0]
    cases = {
        "normal": (
            distributions.normal_two_sided_p_value(-x),
            lambda z: math.erfc(z / math.sqrt(2)),
        ),
        "chi-square": (
            distributions.chi_square_p_value(x, 4),
            lambda s: math.exp(-s / 2) * (1 + s / 2),
        ),
        "log-gamma": (distributions.log_gamma(x), math.lgamma),
    }
    for name, (column, reference_fn) in cases.items():
        expected = [reference_fn(value) for value in values]
        assert evaluate_column(spark, column, values) == pytest.approx(
            expected, abs=1e-8
        ), name


def test_round_half_even_tolerates_floating_point_error(spark):
    values = [0.125, 0.135, 2.675, 0.125 + 1e-15, -0.125, 0.1251, None]
    rounded = evaluate_column(spark, measures.round_half_even(col("x"), 2), values)
    assert rounded == [0.12, 0.14, 2.68, 0.12, -0.12, 0.13, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_checked_int_raises_on_int32_overflow(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_column(
            spark, measures.checked_int("x"), [2**31 - 1], "x BIGINT"
        ) == [2**31 - 1]
        with pytest.raises(Exception, match="x = 2147483648 does not fit"):
            evaluate_column(spark, measures.checked_int("x"), [2**31], "x BIGINT")


def test_time_keys_use_utc_and_floor_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(2022, 9, 12, 0, 14, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
    ]
    time_label = times.format_time_of_day(times.quarter_hour_start("x"))
    keys = F.struct(times.utc_date("x"), times.utc_week_start("x"), time_label)
    assert [
        tuple(row.values())
        for row in evaluate_column(spark, keys, timestamps, "x TIMESTAMP")
    ] == [
        (date(2022, 9, 12), date(2022, 9, 12), "00:00"),
        (date(1969, 12, 31), date(1969, 12, 29), "23:45"),
    ]


def test_period_bounds_and_validation():
    assert str(Period.trailing(date(2022, 9, 19), days=8)) == "2022-09-11..2022-09-18"
    moscow_time = datetime(2022, 9, 19, 2, 20, tzinfo=timezone(timedelta(hours=3)))
    assert times.floor_to_quarter_hour(moscow_time) == datetime(
        2022, 9, 18, 23, 15, tzinfo=UTC
    )
    assert Period.before(moscow_time).whole_days() == Period.before(date(2022, 9, 19))
    with pytest.raises(ValueError, match="cannot end"):
        Period.days(date(2022, 9, 19), date(2022, 9, 1))
