"""Test physical query plans and the code paths that only large or skewed data would trigger."""

import random
import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from feedgauge import Inputs, Period
from feedgauge.functions.periods import filter_by_period
from feedgauge.functions.times import utc_date
from feedgauge.operators.common import graphs
from feedgauge.operators.common.grouping import (
    TASK_BYTES_SETTING,
    aggregate_mostly_unique_keys,
)
from feedgauge.operators.common.joins import (
    BROADCAST_LIMIT_SETTING,
    HOT_KEY_ROWS_SETTING,
    find_hot_keys,
    join_skewed,
    join_lookup,
)
from feedgauge.operators.etl import history, quality
from feedgauge.operators.monitoring import bands, buckets
from feedgauge.operators.reporting import behaviour
from feedgauge.plans.catalog import PLANS, get_expected_sql
from feedgauge.session import materialize, create_parameter_df
from tests.building import (
    RUN_DATE,
    parse_time,
    day,
    make_feed_df,
    like,
    make_message,
    make_messages_df,
    view,
)
from tests.comparing import (
    assert_same_rows,
    collect,
    run_duckdb,
    run_plans,
    settings,
    collect_sorted_tuples,
)

LARGE_SCALE_SETTINGS = {
    BROADCAST_LIMIT_SETTING: 0,
    HOT_KEY_ROWS_SETTING: 4,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
RAW_ROW_SHUFFLE_PATTERN = (
    r"Exchange \(\d+\)\n(?:.*(?:Project|Filter) .*\n)*.*(?:Scan parquet|Range) "
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def shuffles_above_first_scan(plan):
    """Return (keys, partition count) for each shuffle above the plan's first Parquet scan."""
    exchange_ids = re.findall(r"Exchange \((\d+)\)", plan.partition("Scan parquet")[0])
    pattern = r"\({}\) Exchange\n.*\nArguments: hashpartitioning\((.*), (\d+)\)"
    matches = [
        re.search(pattern.format(exchange_id), plan) for exchange_id in exchange_ids
    ]
    return [(re.sub(r"#\w+", "", match[1]), int(match[2])) for match in matches]


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "name",
    [
        "daily_slices",
        "week_over_week",
        "metric_series",
        "welch_ttest",
        "templated_sql_query",
        "experiment_rank_tests",
    ],
)
def test_plans_push_down_filters_prune_columns_and_avoid_python_udfs(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(PLANS[name](spark, sample_dir))
    scans = re.findall(
        r"_actions.parquet\]\nPushedFilters: (.*)\nReadSchema: (.*)", plan
    )
    assert len(scans) == plan.count("_actions.parquet]") > 0
    for pushed_filters, read_schema in scans:
        assert "GreaterThanOrEqual(time," in pushed_filters
        assert "post_id" not in read_schema and "received_at" not in read_schema
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_period_filter_prunes_date_partitions(spark, tmp_path, plan_of):
    feed = make_feed_df(spark, view(1, "09-17 12:00"), view(2)).withColumn(
        "event_date", utc_date()
    )
    feed.write.partitionBy("event_date").parquet(str(tmp_path / "feed_actions.parquet"))
    yesterday_df = filter_by_period(
        Inputs(spark, str(tmp_path)).feed, Period.trailing(RUN_DATE, days=1)
    )
    assert re.search(
        r"PartitionFilters: \[.*>= 2022-09-18.*<= 2022-09-18", plan_of(yesterday_df)
    )
    assert collect_sorted_tuples(yesterday_df, "user_id") == [(2,)]


def test_results_are_unchanged_on_date_partitioned_logs(spark, awkward_dir, tmp_path):
    inputs = Inputs(spark, awkward_dir)
    inputs.job_runs.write.parquet(str(tmp_path / "job_runs.parquet"))
    for name in ("feed_actions", "message_actions"):
        log_df = inputs.table(name).withColumn("event_date", utc_date())
        log_df.write.partitionBy("event_date").parquet(
            str(tmp_path / f"{name}.parquet")
        )

    names = [
        "week_over_week",
        "slices_late_upsert",
        "slices_scheduled_runs",
        "yesterdays_feed",
    ]
    results = run_plans(spark, names, str(tmp_path))
    # This query returns raw rows, which still include the partition column.
    results["yesterdays_feed"] = results["yesterdays_feed"].drop_columns("event_date")
    for name, result in results.items():
        assert_same_rows(result, run_duckdb(awkward_dir, get_expected_sql(PLANS[name])))


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"row_number\(\), 5, Partial",
        plan_of(PLANS["top_units_preview"](spark, sample_dir)),
    )


def test_lookup_is_broadcast_only_when_measured_size_is_within_limit(spark, plan_of):
    df = spark.range(100).withColumn("key", col("id") % 2)
    lookup_df = spark.range(2).select(
        col("id").alias("key"), lit("x" * 1_000).alias("note")
    )
    for limit, is_broadcast in {3_000: True, 1_000: False}.items():
        with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
            joined_df = join_lookup(df, lookup_df, ["key"])
            assert ("Broadcast" in plan_of(joined_df)) == is_broadcast
            assert joined_df.count() == 100


def test_skewed_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 > 0, col("id")).otherwise(0)
    )
    key_counts = df.groupBy("key").count()
    with settings(
        spark, LARGE_SCALE_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    ):
        assert largest_task_share(df.join(key_counts, "key")) > 1 / 3
        assert find_hot_keys(key_counts, "key", "count") == [0]
        for joined_df in (
            join_skewed(df, key_counts, "key", [0]),
            join_lookup(df, key_counts, ["key"]),
        ):
            assert joined_df.count() == 30_000
            assert largest_task_share(joined_df) < 0.16


def test_log_quality_scales_partitions_with_input_and_skips_map_side_aggregation(
    spark, folder, plan_of
):
    num_users = 20 * spark.sparkContext.defaultParallelism
    partition_counts = []
    for user_ids in (range(num_users), range(num_users, 4 * num_users)):
        inputs = folder.add(
            feed_actions=[view(user) for user in user_ids],
            message_actions=[make_message(user, 1) for user in user_ids],
        )
        with settings(spark, {TASK_BYTES_SETTING: 670}):
            plan = plan_of(quality.log_quality(*inputs.logs()))
        assert len(re.findall(RAW_ROW_SHUFFLE_PATTERN, plan)) == 2
        partition_counts.append(
            [int(n) for n in re.findall(r"hashpartitioning\(user_id.*, (\d+)\)", plan)]
        )
    assert [round(large / small) for small, large in zip(*partition_counts)] == [4, 4]


def test_hot_keys_are_aggregated_map_side(spark, plan_of):
    key = when(col("id") % 3 > 0, col("id") - col("id") % 3)
    df = spark.range(30_000, numPartitions=6).select(key.alias("key"))
    with settings(spark, {HOT_KEY_ROWS_SETTING: 1_000}):
        aggregated_df = aggregate_mostly_unique_keys(df, ["key"], F.count("*"))
    plan = plan_of(aggregated_df)
    assert len(re.findall(RAW_ROW_SHUFFLE_PATTERN, plan)) == 1
    assert re.search(
        r"HashAggregate \(\d+\)\n(?:.*(?:Project|Filter) .*\n)+.*Range ", plan
    )
    assert collect_sorted_tuples(aggregated_df) == [
        (None, 10_000),
        *[(key, 2) for key in range(0, 30_000, 3)],
    ]


def test_log_quality_is_unchanged_with_hot_keys_and_small_partitions(spark, folder):
    on_time = view(1, os=None)
    late = view(1, os=None, arrived="09-19 14:00")
    # These two events differ, but their hashes collide because hashing skips nulls.
    colliding_rows = [view(2, age=None, gender=1)] * 5 + [view(2, age=1, gender=None)]
    inputs = folder.add(
        feed_actions=[on_time] * 6
        + [late] * 3
        + colliding_rows
        + [view(3), view(3), view(3, os="ios")],
        message_actions=[make_message(1, None)] * 5 + [make_message(1, 2)],
    )
    with settings(spark, LARGE_SCALE_SETTINGS | {TASK_BYTES_SETTING: 100}):
        assert collect_sorted_tuples(quality.log_quality(*inputs.logs())) == [
            ("feed", day("09-18"), 18, 13, 3, 0, 15, 0),
            ("messages", day("09-18"), 6, 4, 0, 0, 0, 5),
        ]


def test_deduplication_keeps_partition_size_bounded_as_input_grows(
    spark, folder, plan_of
):
    num_users = 200 * spark.sparkContext.defaultParallelism
    for user_ids in (range(num_users), range(num_users, 4 * num_users)):
        feed = folder.add(feed_actions=[view(user) for user in user_ids]).feed
        with settings(spark, {TASK_BYTES_SETTING: 10_000}):
            events = quality.deduplicate_events(feed)
        assert events.count() == user_ids.stop
        assert largest_task_share(events) * user_ids.stop < 150
        assert re.search(RAW_ROW_SHUFFLE_PATTERN, plan_of(events))


def test_deduplication_is_unchanged_with_hot_keys_and_small_partitions(spark, folder):
    hot_key_rows = [view(1, os=None, arrived="09-19 14:00")] * 8 + [view(1, os=None)]
    inputs = folder.add(
        feed_actions=[*hot_key_rows, view(2), view(2), view(2, os="iOS ")]
    )
    with settings(spark, LARGE_SCALE_SETTINGS | {TASK_BYTES_SETTING: 100}):
        assert collect_sorted_tuples(
            quality.deduplicate_events(inputs.feed),
            "user_id",
            "os",
            "received_at",
            "copies",
        ) == [
            (1, None, parse_time("09-18 12:00:01"), 9),
            (2, "iOS", parse_time("09-18 12:00:01"), 2),
            (2, "iOS ", parse_time("09-18 12:00:01"), 1),
        ]


def test_history_shuffles_feed_once_and_scales_partitions_with_input(
    spark, folder, plan_of
):
    existing_history = materialize(
        history.attribute_history(make_feed_df(spark, view(1, "09-01 12:00")))
    )
    num_users = 200 * spark.sparkContext.defaultParallelism
    partition_counts = []
    for user_ids in (range(num_users), range(num_users, 4 * num_users)):
        feed = folder.add(feed_actions=[view(user) for user in user_ids]).feed
        with settings(spark, LARGE_SCALE_SETTINGS | {TASK_BYTES_SETTING: 5_000}):
            results = history.attribute_history(feed), history.restate_history(
                existing_history, feed, feed
            )
            shuffles = [
                shuffles_above_first_scan(plan_of(result)) for result in results
            ]
        assert [[keys for keys, _ in plan_shuffles] for plan_shuffles in shuffles] == [
            ["user_id"],
            ["user_id"],
        ]
        partition_counts.append([count for ((_, count),) in shuffles])
    assert [round(large / small) for small, large in zip(*partition_counts)] == [4, 4]


@pytest.mark.parametrize("per_core", [1, 3])
def test_history_merge_join_adds_no_shuffle_at_runtime(
    spark, folder, plan_of, per_core
):
    existing_history = materialize(
        history.attribute_history(make_feed_df(spark, view(1, "09-01 12:00")))
    )
    feed = folder.add(feed_actions=map(view, range(500))).feed
    shuffle_partitions = per_core * spark.sparkContext.defaultParallelism
    with settings(
        spark,
        LARGE_SCALE_SETTINGS | {"spark.sql.shuffle.partitions": shuffle_partitions},
    ):
        restated_df = history.restate_history(existing_history, feed, feed)
        assert len(restated_df.collect()) == 500
        ((keys, num_partitions),) = shuffles_above_first_scan(plan_of(restated_df))
    assert keys == "user_id" and num_partitions >= shuffle_partitions


def test_history_spreads_hot_user_across_partitions(spark):
    times = [
        parse_time("09-01") + timedelta(minutes=10 * step) for step in range(2_000)
    ]
    feed = make_feed_df(
        spark, *[view(1, time, age=step % 2) for step, time in enumerate(times)]
    )
    static_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, static_plan_conf):
        versions = history.attribute_history(feed)
        assert versions.count() == 2_000
        assert largest_task_share(versions) < 0.25


def test_attribution_shuffles_feed_once_and_scales_partitions_with_input(
    spark, folder, plan_of
):
    num_users = 200 * spark.sparkContext.defaultParallelism
    partition_counts = []
    for user_ids in (range(num_users), range(num_users, 4 * num_users)):
        feed = folder.add(
            feed_actions=[*map(view, user_ids), *map(like, user_ids)]
        ).feed
        with settings(spark, {TASK_BYTES_SETTING: 5_000}):
            shuffles = shuffles_above_first_scan(
                plan_of(behaviour.attribute_likes_to_views(feed))
            )
        _date_shuffle, (keys, count) = shuffles
        assert keys == "user_id"
        partition_counts.append(count)
    assert round(partition_counts[1] / partition_counts[0]) == 4


def test_results_are_unchanged_without_aqe_or_ansi_mode(spark, awkward_dir):
    names = [
        "top_posts_daily",
        "arm_switchers",
        "ingest_feed_export",
        "daily_report_job",
    ]
    legacy_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.ansi.enabled": "false",
    }
    with settings(spark, legacy_conf):
        results = run_plans(spark, names, awkward_dir)
    for name, result in results.items():
        assert_same_rows(result, run_duckdb(awkward_dir, get_expected_sql(PLANS[name])))


def test_connected_components_converges_quickly_on_long_chain(spark, monkeypatch):
    chain = random.Random(0).sample(range(10, 10**9), 1_500)
    pairs = [*zip(chain, chain[1:]), (1, 2)]
    edges = create_parameter_df(
        spark, pairs + [pair[::-1] for pair in pairs], "src BIGINT, dst BIGINT"
    )
    salts = []
    original_choose_leaders = graphs._choose_leaders
    monkeypatch.setattr(
        graphs,
        "_choose_leaders",
        lambda df, salt: salts.append(salt) or original_choose_leaders(df, salt),
    )

    components = (
        graphs.connected_components(edges)
        .groupBy("component", "component_size")
        .count()
    )
    assert collect_sorted_tuples(components) == [(1, 2, 2), (min(chain), 1_500, 1_500)]
    assert len(salts) <= 11


def test_bfs_prefers_nearest_source_over_smaller_id(spark):
    pairs = [(9, 20), (1, 10), (10, 20), (5, 20), (20, 30), (30, 1), (40, 9)]
    edges = create_parameter_df(spark, pairs, "src BIGINT, dst BIGINT")
    visited_df = graphs.multi_source_bfs(
        edges, create_parameter_df(spark, [(1,), (5,), (9,)], "vertex BIGINT")
    )
    assert collect_sorted_tuples(visited_df) == [
        (1, 0, 1),
        (5, 0, 5),
        (9, 0, 9),
        (10, 1, 1),
        (20, 1, 5),
        (30, 2, 5),
    ]


def test_bfs_writes_only_new_vertices_per_hop(spark):
    edges = create_parameter_df(
        spark, [(n, n + 1) for n in range(5)], "src BIGINT, dst BIGINT"
    )
    sources = spark.range(-500, 1).toDF("vertex")
    visited_df = graphs.multi_source_bfs(edges, sources)
    counts_by_hop = visited_df.groupBy("hops").agg(F.count("*"))
    assert collect_sorted_tuples(counts_by_hop) == [
        (0, 501),
        *[(hops, 1) for hops in range(1, 6)],
    ]
    assert spark.read.parquet(*visited_df.inputFiles()).count() == 506


def test_anomaly_detection_partitions_clock_skewed_series_without_changing_results(
    spark,
):
    rng = random.Random(0)
    times = [
        parse_time("09-18") - timedelta(minutes=rng.randrange(900_000))
        for _ in range(20_000)
    ]
    feed = make_feed_df(spark, *[view(1, time) for time in times])
    counts = buckets.fill_gaps(
        buckets.aggregate_bucket_counts(feed, make_messages_df(spark)),
        parse_time("09-19"),
    )
    series = materialize(buckets.unpivot_to_series(counts).filter("metric = 'views'"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            largest_task_share(
                bands.filter_alerts(bands.detect_anomalies_gapless(series))
            )
            < 0.35
        )
    assert_same_rows(
        collect(bands.detect_anomalies_gapless(series)), collect(bands.judge(series))
    )
