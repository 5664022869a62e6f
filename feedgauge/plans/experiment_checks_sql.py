"""DuckDB reference SQL defining the expected results of the queries in ``experiment_checks``."""

from feedgauge.plans.shared_sql import (
    CTR,
    IN_TEST_PERIOD,
    LIKES,
    LOG_CTES,
    UNIT_CTES,
    VIEWS,
    mann_whitney,
    unpivot_metrics_sql,
    two_sided_normal_p_value_sql,
    segments,
    welch,
)

_T_TEST_COLUMNS = "n_control, n_treatment, difference, t, p_value"

# The 97.5% and 80% quantiles of the standard normal distribution.
_Z_975 = 1.959963984540054
_Z_80 = 0.841621233572914

# CTEs for each registered experiment's feed rows and units. `padded` adds a null placeholder
# row per experiment so that experiments with no units still appear in the results.
REGISTRY_CTES = f"""{LOG_CTES},
arms AS (
    SELECT experiment_id, start_date, coalesce(end_date, DATE '9999-12-31') AS end_date,
           unnest([false, true]) AS treated, unnest([control_group, treatment_group]) AS exp_group
    FROM experiments
),
exposed AS (FROM arms JOIN feed USING (exp_group) WHERE event_date BETWEEN start_date AND end_date),
enrolled AS (
    SELECT experiment_id, treated, user_id, {LIKES} AS likes, {VIEWS} AS views, {CTR} AS ctr
    FROM exposed GROUP BY ALL
),
padded AS (FROM enrolled UNION ALL BY NAME SELECT experiment_id FROM experiments)"""

EXPERIMENT_SCORECARD = f"""
WITH {REGISTRY_CTES},
measured AS (
    SELECT *, likes - views * sum(likes) FILTER (NOT treated) OVER experiment
                            / nullif(sum(views) FILTER (NOT treated) OVER experiment, 0)
           AS linearized_likes
    FROM padded WINDOW experiment AS (PARTITION BY experiment_id)
),
samples AS {unpivot_metrics_sql("measured", "views", "likes", "ctr", "linearized_likes")}
SELECT experiment_id, metric, {_T_TEST_COLUMNS} FROM {welch("samples", "experiment_id, metric")}"""

EXPERIMENT_RANK_TESTS = f"""
WITH {REGISTRY_CTES}
FROM {mann_whitney(unpivot_metrics_sql("padded", "views", "likes", "ctr"), "experiment_id, metric")}"""

EXPERIMENT_POOLED_INTERVALS = f"""
WITH {REGISTRY_CTES},
rated AS (
    SELECT *, sum(likes) OVER arm / nullif(sum(views) OVER arm, 0) AS rate
    FROM padded WINDOW arm AS (PARTITION BY experiment_id, treated)
),
spreads AS (
    SELECT experiment_id, treated, rate,
           round(var_samp(likes - rate * views), 24) / count(*) / pow(avg(views), 2) AS variance
    FROM rated GROUP BY ALL
),
gaps AS (
    SELECT experiment_id, max(rate) FILTER (NOT treated) AS ctr_control,
           max(rate) FILTER (treated) AS ctr_treatment,
           sqrt(nullif(max(variance) FILTER (NOT treated) + max(variance) FILTER (treated), 0))
               AS std_error,
           ctr_treatment - ctr_control AS difference
    FROM spreads GROUP BY experiment_id
)
SELECT *, difference - {_Z_975} * std_error AS ci_low,
       difference + {_Z_975} * std_error AS ci_high,
       {two_sided_normal_p_value_sql("abs(difference / std_error)")} AS p_value
FROM gaps"""

EXPERIMENT_SENSITIVITY = f"""
WITH {REGISTRY_CTES}
SELECT experiment_id, metric, mean_control, difference,
       ({_Z_975} + {_Z_80}) * sqrt(nullif(e0 + e1, 0)) AS detectable_difference,
       100 * detectable_difference / nullif(mean_control, 0) AS detectable_pct
FROM {welch(unpivot_metrics_sql("padded", "views", "likes", "ctr"), "experiment_id, metric")}"""

EXPERIMENT_DAILY_TREND = f"""
WITH {REGISTRY_CTES},
samples AS (
    SELECT experiment_id, days.event_date, treated, user_id, {CTR} AS value
    FROM (SELECT DISTINCT experiment_id, event_date FROM exposed) AS days
    JOIN exposed USING (experiment_id) WHERE exposed.event_date <= days.event_date GROUP BY ALL
)
SELECT experiment_id, event_date, {_T_TEST_COLUMNS} FROM {welch("samples", "experiment_id, event_date")}"""

MESSENGER_GUARDRAIL_TEST = f"""
WITH {REGISTRY_CTES},
samples AS (
    SELECT experiment_id, treated,
           (SELECT count(receiver_id) FROM sent
            WHERE sent.user_id = padded.user_id AND event_date BETWEEN start_date AND end_date)
               AS value
    FROM padded LEFT JOIN arms USING (experiment_id, treated)
)
SELECT experiment_id, n_control, n_treatment, mean_control, mean_treatment, t, p_value
FROM {welch("samples", "experiment_id")}"""

EXPERIMENT_SEGMENT_EFFECTS = f"""
WITH {LOG_CTES},
samples AS (
    SELECT dimension, dimension_value, exp_group = 2 AS treated, user_id, {CTR} AS value
    FROM {segments("feed")}
    WHERE dimension_value IS NOT NULL AND exp_group IN (1, 2) AND {IN_TEST_PERIOD} GROUP BY ALL
),
tests AS (
    SELECT dimension, dimension_value, {_T_TEST_COLUMNS},
           p_value * count(p_value) OVER () / count(p_value) OVER (ORDER BY p_value) AS scaled
    FROM {welch("samples", "dimension, dimension_value")}
)
SELECT * EXCLUDE (scaled),
       (SELECT min(scaled) FROM tests AS later WHERE later.p_value >= tests.p_value) AS q_value
FROM tests"""

PRE_PERIOD_ADJUSTED_TEST = f"""
WITH {LOG_CTES}, {UNIT_CTES},
rates AS (
    SELECT control_group, treatment_group, exp_group = treatment_group AS treated, y, x
    FROM pairs LEFT JOIN (SELECT exp_group, units.ctr AS y, pre_units.ctr AS x
                          FROM units LEFT JOIN pre_units USING (exp_group, user_id)
                          WHERE y IS NOT NULL) ON exp_group IN (control_group, treatment_group)
),
fits AS (
    SELECT control_group, avg(x) AS centre,
           coalesce(covar_samp(x, y) / nullif(round(var_samp(x), 24), 0), 0) AS theta
    FROM rates GROUP BY ALL
),
samples AS (
    SELECT *, y - coalesce(theta * (x - centre), 0) AS value
    FROM rates JOIN fits USING (control_group)
)
SELECT control_group, treatment_group, n_control, n_treatment, theta, difference, t, p_value
FROM {welch("samples", "control_group, treatment_group, theta")}"""

CTR_SHIFT_MATRIX = f"""
WITH {LOG_CTES}, {UNIT_CTES}
SELECT *, users / sum(users) OVER (PARTITION BY exp_group, pre_band) AS share
FROM (SELECT exp_group, CAST(least(10 * pre.likes // pre.views, 9) AS INT) AS pre_band,
             CAST(least(10 * units.likes // units.views, 9) AS INT) AS test_band, count(*) AS users
      FROM units JOIN pre_units AS pre USING (exp_group, user_id)
      WHERE exp_group BETWEEN 0 AND 3 AND pre.views > 0 AND units.views > 0 GROUP BY ALL)"""

SAMPLE_RATIO_CHECK = f"""
WITH {LOG_CTES},
sizes AS (
    SELECT CAST(date_trunc('week', time) AS DATE) AS week_start, dimension, dimension_value,
           exp_group, count(DISTINCT user_id) AS users
    FROM ({segments("feed", ("os", "gender", "source"))} UNION ALL SELECT *, 'all', 'all' FROM feed)
    WHERE dimension_value IS NOT NULL AND exp_group BETWEEN 0 AND 4 GROUP BY ALL
)
SELECT week_start, dimension, dimension_value, CAST(sum(users) AS BIGINT) AS units,
       (5 * sum(users * users) - units * units) / units AS chi_square,
       exp(-chi_square / 2) * (1 + chi_square / 2) AS p_value
FROM sizes GROUP BY 1, 2, 3"""

ARM_SWITCHERS = f"""
WITH {LOG_CTES}
SELECT user_id, array_to_string(list_sort(list(DISTINCT exp_group)), ',') AS arms,
       first(exp_group ORDER BY time, exp_group) AS first_group,
       count(*) FILTER (switched) AS switches, min(time) FILTER (switched) AS first_switch_time
FROM (SELECT *, exp_group <> lag(exp_group) OVER (PARTITION BY user_id ORDER BY time, exp_group)
             AS switched
      FROM feed WHERE exp_group IS NOT NULL)
GROUP BY ALL HAVING count(DISTINCT exp_group) > 1"""

OUTLIER_USER_CLIPPING = f"""
WITH RECURSIVE {LOG_CTES},
viewers AS (SELECT user_id, count(*) AS views FROM feed WHERE is_view = 1 GROUP BY ALL),
limits(round_number, threshold) AS (
    SELECT 0, CAST('infinity' AS DOUBLE)
    UNION ALL
    SELECT round_number + 1, avg(views) + 5 * stddev_samp(views) AS next_threshold
    FROM limits JOIN viewers ON views <= threshold
    GROUP BY round_number HAVING max(views) > next_threshold
)
SELECT user_id, views, min(round_number) AS round_number, max(threshold) AS threshold
FROM viewers JOIN limits ON views > threshold GROUP BY ALL"""

MESSAGE_COMMUNITIES = """
WITH RECURSIVE
links AS (
    SELECT user_id, receiver_id AS contact FROM message_actions WHERE user_id <> receiver_id
    INTERSECT SELECT receiver_id, user_id FROM message_actions
),
labels(user_id, community_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM links
    UNION ALL
    SELECT contact, min(changed.community_id)
    FROM labels AS changed JOIN links USING (user_id)
    JOIN recurring.labels AS known ON known.user_id = contact
    WHERE changed.community_id < known.community_id GROUP BY contact
)
SELECT user_id, community_id, count(*) OVER (PARTITION BY community_id) AS community_size, contacts
FROM labels JOIN (SELECT user_id, count(*) AS contacts FROM links GROUP BY ALL) USING (user_id)"""

TREATMENT_SPILLOVER_HOPS = f"""
WITH RECURSIVE {LOG_CTES}, {UNIT_CTES},
steps AS (
    SELECT DISTINCT user_id, receiver_id FROM sent
    WHERE receiver_id IS NOT NULL AND {IN_TEST_PERIOD}
),
reached(user_id, hops, nearest_treated_id) USING KEY (user_id) AS (
    SELECT user_id, 0, user_id FROM units WHERE exp_group = 2
    UNION ALL
    SELECT receiver_id, min(hops) + 1, min(nearest_treated_id)
    FROM reached JOIN steps USING (user_id)
    WHERE receiver_id NOT IN (SELECT user_id FROM recurring.reached) GROUP BY receiver_id
)
SELECT user_id, hops, nearest_treated_id
FROM units LEFT JOIN reached USING (user_id) WHERE exp_group = 1"""
