"""DuckDB reference SQL defining the expected results of the queries in ``reports``."""

from feedgauge.plans.shared_sql import (
    CTR,
    IN_REPORT_PERIOD,
    BEFORE_RUN_DATE,
    LIKES,
    LOG_CTES,
    VIEWS,
    format_change_sql,
    round_half_even_sql,
    unpivot_metrics_sql,
    format_number_sql,
    percent_change,
    segments,
)

DAU_ANY = f"""
WITH {LOG_CTES}
SELECT event_date, count(DISTINCT user_id) AS dau_any
FROM app WHERE {IN_REPORT_PERIOD} GROUP BY ALL"""

DAU_BOTH = f"""
WITH {LOG_CTES}
SELECT event_date, count(*) AS dau_both
FROM (SELECT event_date, user_id FROM feed INTERSECT SELECT event_date, user_id FROM sent)
WHERE {IN_REPORT_PERIOD} GROUP BY ALL"""

FEED_DAU_CTR = f"""
WITH {LOG_CTES}
SELECT event_date, count(DISTINCT user_id) AS dau, {CTR} AS ctr
FROM feed WHERE {IN_REPORT_PERIOD} GROUP BY ALL"""

TEMPLATED_SQL_QUERY = FEED_DAU_CTR

DAILY_ACTIONS = f"""
WITH {LOG_CTES}
SELECT event_date, action, count(*) AS events FROM feed WHERE {IN_REPORT_PERIOD} GROUP BY ALL"""

DAILY_MESSAGES = f"""
WITH {LOG_CTES}
SELECT event_date, count(DISTINCT user_id) AS senders, count(receiver_id) AS messages,
       {round_half_even_sql("messages / senders", 2)} AS avg_messages
FROM sent WHERE {IN_REPORT_PERIOD} GROUP BY event_date"""

COHORT_RETENTION = f"""
WITH {LOG_CTES}
SELECT CAST(event_date AS TIMESTAMP) AS date, cohort.source, count(*) AS total_users
FROM (SELECT user_id, source FROM feed GROUP BY ALL
      HAVING min(event_date) = DATE '2022-09-12') AS cohort
JOIN (SELECT DISTINCT user_id, event_date, source FROM feed WHERE {BEFORE_RUN_DATE}) USING (user_id)
GROUP BY ALL"""

_REPORT_METRICS = (
    "dau_any",
    "dau_feed",
    "dau_both",
    "ctr",
    "likes",
    "views",
    "messages",
)

WEEK_OVER_WEEK = f"""
WITH {LOG_CTES},
days AS (
    SELECT event_date, count(DISTINCT user_id) AS dau_any,
           count(DISTINCT user_id) FILTER (log_name = 'feed') AS dau_feed,
           dau_feed + count(DISTINCT user_id) FILTER (log_name = 'messages') - dau_any AS dau_both,
           coalesce({VIEWS}, 0) AS views, coalesce({LIKES}, 0) AS likes, {CTR} AS ctr,
           count(receiver_id) AS messages
    FROM (VALUES (DATE '2022-09-11'), (DATE '2022-09-18')) AS wanted(event_date)
    LEFT JOIN app USING (event_date) GROUP BY event_date
),
series AS {unpivot_metrics_sql("days", *_REPORT_METRICS)}
SELECT now.metric, now.event_date AS report_date, now.value, old.value AS week_ago,
       {round_half_even_sql(percent_change("now.value", "old.value"), 2)} AS change_pct
FROM series AS now JOIN series AS old
  ON old.metric = now.metric AND old.event_date = now.event_date - 7"""

DAILY_REPORT_JOB = WEEK_OVER_WEEK

DAILY_DIGEST = f"""
SELECT report_date, 'Daily report for ' || report_date || chr(10) || string_agg(
           label || ': '
           || if(metric = 'ctr', {format_number_sql("value", 3)}, {format_number_sql("value", 0)})
           || ' (a week earlier '
           || if(metric = 'ctr', {format_number_sql("week_ago", 3)}, {format_number_sql("week_ago", 0)})
           || ', ' || {format_change_sql("change_pct")} || ')', chr(10) ORDER BY position) AS text
FROM ({WEEK_OVER_WEEK})
JOIN (VALUES (1, 'dau_any', 'Active users, whole app'), (2, 'dau_feed', 'Active users, feed'),
             (3, 'dau_both', 'Active users, both feed and messenger'),
             (4, 'ctr', 'Click-through rate'), (5, 'likes', 'Likes'), (6, 'views', 'Views'),
             (7, 'messages', 'Messages')) AS lines(position, metric, label) USING (metric)
GROUP BY report_date"""

REPORT_SERIES = f"""
SELECT metric, series, event_date, CAST(value AS DOUBLE) AS value
FROM (
    SELECT 'dau_any', 'all', event_date, dau_any FROM ({DAU_ANY})
    UNION ALL SELECT 'dau_feed', 'all', event_date, dau FROM ({FEED_DAU_CTR})
    UNION ALL SELECT 'dau_both', 'all', event_date, dau_both FROM ({DAU_BOTH})
    UNION ALL SELECT 'ctr', 'all', event_date, ctr FROM ({FEED_DAU_CTR})
    UNION ALL SELECT 'actions', action, event_date, events FROM ({DAILY_ACTIONS})
    UNION ALL SELECT 'avg_messages', 'all', event_date, avg_messages FROM ({DAILY_MESSAGES})
    UNION ALL SELECT 'retention', source, CAST(date AS DATE), total_users FROM ({COHORT_RETENTION})
) AS points(metric, series, event_date, value)
WHERE event_date >= DATE '2022-09-12' ORDER BY metric, series NULLS FIRST, event_date"""

AUDIENCE_OVERLAP = f"""
WITH {LOG_CTES}
SELECT grain, period_start, count(*) FILTER (logs = ['feed']) AS feed_only,
       count(*) FILTER (logs = ['messages']) AS messenger_only,
       count(*) FILTER (len(logs) = 2) AS both_products
FROM (SELECT grain, CAST(date_trunc(grain, time) AS DATE) AS period_start, user_id,
             list(DISTINCT log_name) AS logs
      FROM (SELECT *, unnest(['day', 'week']) AS grain FROM app) GROUP BY ALL)
GROUP BY ALL"""

WEEK_OVER_WEEK_SLICES = f"""
WITH {LOG_CTES},
days AS (
    SELECT event_date, dimension, dimension_value, count(DISTINCT user_id) AS dau,
           {VIEWS} AS views, {LIKES} AS likes, {CTR} AS ctr
    FROM {segments("feed")} WHERE dimension_value IS NOT NULL AND {BEFORE_RUN_DATE} GROUP BY ALL
),
series AS {unpivot_metrics_sql("days", "dau", "views", "likes", "ctr")}
SELECT event_date, dimension, dimension_value, metric, now.value, old.value AS week_ago,
       {percent_change("now.value", "old.value")} AS change_pct
FROM series AS now
LEFT JOIN (SELECT * REPLACE (event_date + 7 AS event_date) FROM series) AS old
USING (event_date, dimension, dimension_value, metric)"""

AUDIENCE_CUBE = f"""
WITH {LOG_CTES}
SELECT week_start,
       coalesce(nullif(concat_ws(',', if(grouping(os) = 0, 'os', NULL),
                                      if(grouping(gender) = 0, 'gender', NULL),
                                      if(grouping(age) = 0, 'age', NULL),
                                      if(grouping(source) = 0, 'source', NULL)), ''), 'all')
           AS grouped_by,
       os, gender, age, source, count(DISTINCT user_id) AS users,
       {VIEWS} AS views, {LIKES} AS likes, {CTR} AS ctr
FROM (SELECT *, CAST(date_trunc('week', time) AS DATE) AS week_start FROM feed)
GROUP BY week_start, CUBE (os, gender, age, source)"""

ROLLING_ACTIVE_USERS = f"""
WITH {LOG_CTES},
visits AS (SELECT DISTINCT event_date AS day, user_id FROM app)
SELECT event_date, count(DISTINCT user_id) FILTER (day = event_date) AS dau,
       count(DISTINCT user_id) FILTER (day > event_date - 7) AS wau,
       count(DISTINCT user_id) AS mau, dau / mau AS stickiness
FROM (SELECT DISTINCT event_date FROM app WHERE {BEFORE_RUN_DATE})
JOIN visits ON day BETWEEN event_date - 29 AND event_date GROUP BY event_date"""

WEEKLY_USER_FLOW = f"""
WITH {LOG_CTES},
weeks AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', time) AS DATE) AS week_start
    FROM feed WHERE {BEFORE_RUN_DATE}
)
SELECT week_start, count(*) FILTER (week_start = first_week) AS new_users,
       count(*) FILTER (is_active AND was_active) AS retained_users,
       count(*) FILTER (was_active IS NULL AND week_start > first_week) AS returning_users,
       count(*) FILTER (is_active IS NULL) AS lost_users
FROM (SELECT *, true AS is_active, min(week_start) OVER (PARTITION BY user_id) AS first_week
      FROM weeks)
FULL JOIN (SELECT user_id, week_start + 7 AS week_start, true AS was_active FROM weeks)
USING (user_id, week_start)
WHERE week_start < DATE '2022-09-19' GROUP BY ALL"""
