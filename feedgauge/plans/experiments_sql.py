"""DuckDB reference SQL defining the expected results of the queries in ``experiments``."""

from feedgauge.plans.shared_sql import (
    IN_PRE_PERIOD,
    IN_TEST_PERIOD,
    LOG_CTES,
    UNIT_CTES,
    round_half_even_sql,
    mann_whitney,
    unpivot_metrics_sql,
    total,
    welch,
    hash_bucket_sql,
)

# CTEs for the main arm pair: units, smoothed CTR, bucket aggregates and test samples.
_MAIN_PAIR_CTES = f"""{LOG_CTES}, {UNIT_CTES},
main AS (FROM units WHERE exp_group IN (1, 2)),
smoothed AS (
    SELECT exp_group, user_id, likes, views,
           sum(likes) OVER arm / nullif(sum(views) OVER arm, 0) AS arm_ctr,
           (likes + 5 * arm_ctr) / (views + 5) AS smoothed_ctr
    FROM main WINDOW arm AS (PARTITION BY exp_group)
),
buckets AS (
    SELECT exp_group, bucket, count(*) AS users, {total("likes")} AS likes,
           {total("views")} AS views, sum(likes) / nullif(sum(views), 0) AS bucket_ctr
    FROM {hash_bucket_sql("main")} GROUP BY ALL
),
samples AS (
    SELECT *, exp_group = 2 AS treated
    FROM (SELECT 'ctr' AS metric, exp_group, ctr AS value FROM main
          UNION ALL SELECT 'pre_ctr', exp_group, ctr FROM pre_units WHERE exp_group IN (1, 2)
          UNION ALL SELECT 'smoothed_ctr', exp_group, smoothed_ctr FROM smoothed
          UNION ALL SELECT 'bucket_ctr', exp_group, bucket_ctr FROM buckets
          UNION ALL SELECT unnest(['ctr', 'pre_ctr', 'smoothed_ctr', 'bucket_ctr']), NULL, NULL)
)"""

AB_TEST_JOB = f"""
WITH {_MAIN_PAIR_CTES}
SELECT metric, 'welch' AS test, n_control, n_treatment, t AS statistic, p_value
FROM {welch("samples", "metric")}
UNION ALL
SELECT metric, 'mann_whitney', n_control, n_treatment, if(p_value IS NULL, NULL, u), p_value
FROM {mann_whitney("samples", "metric")} WHERE metric <> 'pre_ctr'"""

_WELCH_TESTS = f"""
WITH {_MAIN_PAIR_CTES} SELECT n_control, n_treatment, t, df, p_value FROM {welch("samples", "metric")}"""

WELCH_TTEST = f"{_WELCH_TESTS} WHERE metric = 'ctr'"

AA_PRE_PERIOD_TEST = f"{_WELCH_TESTS} WHERE metric = 'pre_ctr'"

MANN_WHITNEY = f"WITH {_MAIN_PAIR_CTES} FROM {mann_whitney('samples', 'metric')} WHERE metric = 'ctr'"

SMOOTHED_CTR = f"WITH {_MAIN_PAIR_CTES} FROM smoothed"

SMOOTHED_CTR_TESTS = f"FROM ({AB_TEST_JOB}) WHERE metric = 'smoothed_ctr'"

BUCKET_CTR = f"WITH {_MAIN_PAIR_CTES} FROM buckets"

BUCKET_CTR_TESTS = f"FROM ({AB_TEST_JOB}) WHERE metric = 'bucket_ctr'"

_LINEARIZED_CTES = f"""{LOG_CTES}, {UNIT_CTES},
linearized AS (
    SELECT *, exp_group = treatment_group AS treated,
           (SELECT sum(likes) / nullif(sum(views), 0) FROM units AS control
            WHERE control.exp_group = control_group) AS control_ctr
    FROM pairs LEFT JOIN units ON exp_group IN (control_group, treatment_group)
),
measured AS (SELECT *, likes - control_ctr * views AS linearized_likes FROM linearized)"""

LINEARIZED_LIKES = f"""
WITH {_LINEARIZED_CTES}
SELECT exp_group, user_id, control_group, likes, views, control_ctr, linearized_likes
FROM measured WHERE user_id IS NOT NULL"""

_PAIR_METRIC_KEYS = "control_group, treatment_group, metric, control_ctr"

LINEARIZED_TTEST = f"""
WITH {_LINEARIZED_CTES}
SELECT {_PAIR_METRIC_KEYS}, n_control, n_treatment, t, df, p_value
FROM {welch(unpivot_metrics_sql("measured", "ctr", "linearized_likes"), _PAIR_METRIC_KEYS)}"""

LINEARIZED_TEST_JOB = LINEARIZED_TTEST

PERIOD_AUDIENCE = f"""
WITH {LOG_CTES}
SELECT 'pre' AS period, count(DISTINCT user_id) AS audience FROM feed WHERE {IN_PRE_PERIOD}
UNION ALL SELECT 'test', count(DISTINCT user_id) FROM feed WHERE {IN_TEST_PERIOD}"""

USER_CTR = f"WITH {LOG_CTES}, {UNIT_CTES} FROM units WHERE exp_group BETWEEN 0 AND 4"

ARM_SIZES = f"SELECT exp_group, count(*) AS users FROM ({USER_CTR}) GROUP BY ALL"

ARM_GLOBAL_CTR = f"""
SELECT exp_group, sum(likes) / nullif(sum(views), 0) AS pooled_ctr FROM ({USER_CTR}) GROUP BY ALL"""

ARM_SUMMARY = f"""
WITH {LOG_CTES}, {UNIT_CTES}
SELECT period, exp_group, audience, count(*) AS users, {total("likes")} AS likes,
       {total("views")} AS views, sum(likes) / nullif(sum(views), 0) AS pooled_ctr,
       {round_half_even_sql("avg(ctr)", 3)} AS mean_ctr
FROM (SELECT 'pre' AS period, * FROM pre_units UNION ALL SELECT 'test', * FROM units)
JOIN ({PERIOD_AUDIENCE}) USING (period) GROUP BY 1, 2, 3"""

ARM_MEAN_CTR = (
    f"SELECT period, exp_group, mean_ctr FROM ({ARM_SUMMARY}) WHERE exp_group IN (1, 2)"
)

TOP_UNITS_PREVIEW = f"""
WITH {LOG_CTES}, {UNIT_CTES}
SELECT exp_group,
       CAST(row_number() OVER (PARTITION BY exp_group ORDER BY views DESC, user_id) AS INT)
           AS position,
       user_id, likes, views,
       views / nullif(sum(views) OVER (PARTITION BY exp_group), 0) AS view_share
FROM units QUALIFY position <= 5"""

_BIN_INDEX_EXPR = "CAST(if(hi = lo, 0, least(floor(k * (value - lo) / (hi - lo) + 1e-9), k - 1)) AS INT)"
_BIN_EDGE_EXPRS = (
    "lo + (hi - lo) * bin / k AS bin_low, lo + (hi - lo) * (bin + 1) / k AS bin_high"
)

CTR_HISTOGRAM = f"""
WITH {_MAIN_PAIR_CTES},
scaled AS (
    SELECT exp_group, value, min(value) OVER () AS lo, max(value) OVER () AS hi,
           count(*) OVER () AS n,
           quantile_cont(value, 0.75) OVER () - quantile_cont(value, 0.25) OVER () AS iqr,
           ceil(round(greatest(log2(n) + 1, (hi - lo) * cbrt(n) / nullif(2 * iqr, 0)), 9)) AS k
    FROM samples WHERE metric = 'ctr' AND value IS NOT NULL
)
SELECT exp_group, bin, {_BIN_EDGE_EXPRS}, count(*) AS users
FROM (SELECT *, {_BIN_INDEX_EXPR} AS bin FROM scaled) GROUP BY ALL"""

SMOOTHED_CTR_HISTOGRAM = f"""
WITH {_MAIN_PAIR_CTES},
scaled AS (
    SELECT exp_group, value, min(value) OVER arm AS lo, max(value) OVER arm AS hi, 30 AS k
    FROM samples WHERE metric = 'smoothed_ctr' AND value IS NOT NULL
    WINDOW arm AS (PARTITION BY exp_group)
)
SELECT exp_group, bin, {_BIN_EDGE_EXPRS}, count(*) FILTER (bin = {_BIN_INDEX_EXPR}) AS users
FROM (SELECT *, CAST(unnest(range(30)) AS INT) AS bin FROM scaled) GROUP BY ALL"""

METRIC_HISTOGRAM = f"""
WITH {_MAIN_PAIR_CTES},
scaled AS (
    SELECT *, min(value) OVER () AS lo, max(value) OVER () AS hi, 30 AS k
    FROM samples WHERE metric = 'bucket_ctr' AND value IS NOT NULL
)
SELECT metric, exp_group, bin, {_BIN_EDGE_EXPRS}, count(*) AS count
FROM (SELECT *, {_BIN_INDEX_EXPR} AS bin FROM scaled) GROUP BY ALL"""
