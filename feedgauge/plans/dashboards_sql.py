"""DuckDB reference SQL defining the expected results of the queries in ``dashboards``."""

from feedgauge.plans.shared_sql import (
    CTR,
    BEFORE_RUN_DATE,
    IN_COMPLETED_INTERVAL,
    LIKES,
    LOG_CTES,
    VIEWS,
    round_half_even_sql,
)

# CTEs for feed events before the run date, each user's first-seen date and their first-day sources.
_NEW_USER_CTES = f"""
past AS (FROM feed WHERE {BEFORE_RUN_DATE}),
users AS (SELECT user_id, min(event_date) AS first_day FROM past GROUP BY ALL),
newcomers AS (
    SELECT DISTINCT user_id, source, first_day
    FROM past JOIN users USING (user_id) WHERE event_date = first_day
)"""

DASHBOARD_TODAY = f"""
WITH {LOG_CTES},
today AS (FROM feed WHERE event_date = DATE '2022-09-19' AND {IN_COMPLETED_INTERVAL})
SELECT ts, strftime(ts, '%H:%M') AS hm, count(DISTINCT user_id) AS users_feed,
       {VIEWS} AS views, {LIKES} AS likes, {CTR} AS ctr,
       (SELECT count(DISTINCT user_id) FROM today AS seen WHERE seen.ts <= today.ts) AS users_so_far
FROM today GROUP BY ts"""

DASHBOARD_HISTORY = f"""
WITH {LOG_CTES}
SELECT event_date, count(DISTINCT user_id) AS dau_any,
       count(DISTINCT user_id) FILTER (log_name = 'feed') AS dau_feed,
       count(DISTINCT user_id) FILTER (log_name = 'messages') AS dau_messenger,
       dau_feed + dau_messenger - dau_any AS dau_both,
       {VIEWS} AS views, {LIKES} AS likes, {CTR} AS ctr, count(receiver_id) AS messages,
       {round_half_even_sql("messages / nullif(dau_messenger, 0)", 2)} AS avg_messages
FROM app WHERE {BEFORE_RUN_DATE} GROUP BY event_date"""

RETENTION_MATRIX = f"""
WITH {LOG_CTES},
members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_date, source) AS cohort_size
    FROM (SELECT user_id, source, min(event_date) AS cohort_date FROM feed GROUP BY ALL)
)
SELECT cohort_date, members.source, CAST(event_date - cohort_date AS INT) AS day_offset,
       cohort_size, count(DISTINCT user_id) AS active_users,
       active_users / cohort_size AS retention
FROM members JOIN feed USING (user_id)
WHERE event_date >= cohort_date AND {BEFORE_RUN_DATE} GROUP BY 1, 2, 3, 4"""

CAMPAIGN_COHORT = f"""
WITH {LOG_CTES}, {_NEW_USER_CTES},
cohorts AS (
    SELECT campaign_id, user_id
    FROM campaigns JOIN newcomers USING (source) WHERE first_day = cohort_date
),
sides AS (
    SELECT campaign_id, user_id, first_day, cohorts.user_id IS NOT NULL AS in_campaign
    FROM (SELECT *, unnest((SELECT list(DISTINCT campaign_id) FROM cohorts)) AS campaign_id
          FROM users)
    LEFT JOIN cohorts USING (campaign_id, user_id)
),
activity AS (
    SELECT campaign_id, in_campaign, CAST(event_date - first_day AS INT) AS day_offset,
           count(DISTINCT user_id) AS active_users, {VIEWS} AS views, {LIKES} AS likes, {CTR} AS ctr
    FROM sides JOIN past USING (user_id) GROUP BY ALL
)
SELECT campaign_id, in_campaign, day_offset, count(*) AS eligible_users, active_users,
       active_users / count(*) AS retention, views, likes, ctr
FROM activity JOIN sides USING (campaign_id, in_campaign)
WHERE first_day + day_offset < DATE '2022-09-19'
GROUP BY campaign_id, in_campaign, day_offset, active_users, views, likes, ctr"""

CAMPAIGN_EFFICIENCY = f"""
WITH {LOG_CTES}, {_NEW_USER_CTES},
returned AS (
    SELECT DISTINCT user_id FROM past JOIN users USING (user_id)
    WHERE event_date - first_day BETWEEN 1 AND 7
)
SELECT campaign_id, count(*) FILTER (first_day = cohort_date) AS new_users,
       count(*) FILTER (cohort_date - first_day BETWEEN 1 AND 7) / 7 AS baseline_users,
       count(returned.user_id) FILTER (first_day = cohort_date) AS retained_users,
       CAST(spend AS DOUBLE) / nullif(new_users, 0) AS cost_per_user,
       CAST(spend AS DOUBLE) / nullif(retained_users, 0) AS cost_per_retained
FROM campaigns LEFT JOIN newcomers USING (source) LEFT JOIN returned USING (user_id)
GROUP BY campaign_id, spend"""

RETENTION_BY_MESSENGER_USE = f"""
WITH {LOG_CTES}, {_NEW_USER_CTES},
described AS (
    SELECT user_id, first_day, unnest([1, 3, 7, 14, 28]) AS day_offset,
           EXISTS (FROM sent WHERE sent.user_id = users.user_id AND event_date = first_day)
               AS wrote,
           EXISTS (FROM sent WHERE receiver_id = users.user_id AND event_date = first_day) AS got
    FROM users
)
SELECT CASE WHEN wrote AND got THEN 'both' WHEN wrote THEN 'sent'
            WHEN got THEN 'received' ELSE 'none' END AS first_day_use,
       day_offset, count(*) AS eligible_users, count(event_date) AS retained_users,
       retained_users / eligible_users AS retention
FROM described LEFT JOIN (SELECT DISTINCT user_id, event_date FROM past) AS visits
  ON visits.user_id = described.user_id AND event_date = first_day + day_offset
WHERE first_day + day_offset < DATE '2022-09-19' GROUP BY 1, 2"""

APP_SESSIONS = f"""
WITH {LOG_CTES},
starts AS (
    SELECT user_id, time AS session_start FROM (SELECT DISTINCT user_id, time FROM app)
    QUALIFY coalesce(time >= lag(time) OVER (PARTITION BY user_id ORDER BY time)
                             + INTERVAL 30 MINUTE, true)
)
SELECT app.user_id, session_start, max(time) AS session_end, count(*) AS events,
       {VIEWS} AS views, {LIKES} AS likes, count(receiver_id) AS messages
FROM app ASOF JOIN starts ON app.user_id = starts.user_id AND time >= session_start GROUP BY ALL"""

TOP_POSTS_DAILY = f"""
WITH {LOG_CTES}
SELECT event_date,
       CAST(row_number() OVER (PARTITION BY event_date ORDER BY views DESC, post_id) AS INT)
           AS position,
       post_id, views, likes, reach, likes / views AS ctr
FROM (SELECT event_date, post_id, {VIEWS} AS views, {LIKES} AS likes,
             count(DISTINCT user_id) FILTER (is_view = 1) AS reach
      FROM feed WHERE post_id IS NOT NULL GROUP BY ALL)
WHERE views > 0 QUALIFY position <= 10"""

LIKE_ATTRIBUTION = f"""
WITH {LOG_CTES},
delays AS (
    SELECT l.event_date, (epoch_us(l.time) - epoch_us(v.time)) / 1e6 AS delay
    FROM (FROM feed WHERE is_like = 1) AS l ASOF LEFT JOIN (FROM feed WHERE is_view = 1) AS v
      ON l.user_id = v.user_id AND l.post_id = v.post_id AND l.time >= v.time
)
SELECT event_date, count(*) AS likes, count(*) FILTER (delay <= 3600) AS attributed_likes,
       avg(delay) FILTER (delay <= 3600) AS mean_delay_seconds
FROM delays GROUP BY ALL"""

MESSAGE_RECIPROCITY = f"""
WITH {LOG_CTES},
sides AS (
    SELECT event_date, user_id, receiver_id, min(epoch_us(time)) AS opened, count(*) AS messages
    FROM sent WHERE user_id <> receiver_id GROUP BY ALL
),
talks AS (
    SELECT event_date, list_sort([user_id, receiver_id]), sum(messages) AS messages,
           CASE WHEN count(*) = 2 THEN (max(opened) - min(opened)) / 1e6 END AS wait
    FROM sides GROUP BY ALL
)
SELECT event_date, count(*) AS conversations, count(wait) AS mutual_conversations,
       CAST(sum(messages) AS BIGINT) AS messages, median(wait) AS median_wait_seconds
FROM talks GROUP BY ALL"""


def _funnel_step_sql(step: int, previous_cte: str, events_sql: str) -> str:
    return f"""(
    SELECT user_id, entered, source, {step} AS step, min(later.time) AS time
    FROM {previous_cte} JOIN ({events_sql}) AS later USING (user_id)
    WHERE later.time >= {previous_cte}.time AND later.time < entered + INTERVAL 168 HOUR
    GROUP BY ALL)"""


NEWCOMER_FUNNEL = f"""
WITH {LOG_CTES},
past AS (FROM feed WHERE {BEFORE_RUN_DATE}),
exchanges AS (FROM sent WHERE {BEFORE_RUN_DATE} AND user_id <> receiver_id),
viewed AS (
    SELECT user_id, time AS entered, source, 1 AS step, time FROM past WHERE action = 'view'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time, source NULLS LAST) = 1
),
liked AS {_funnel_step_sql(2, "viewed", "SELECT user_id, time FROM past WHERE action = 'like'")},
wrote AS {_funnel_step_sql(3, "liked", "SELECT user_id, time FROM exchanges")},
heard AS {_funnel_step_sql(4, "wrote", "SELECT receiver_id AS user_id, time FROM exchanges")},
reached AS (FROM viewed UNION ALL FROM liked UNION ALL FROM wrote UNION ALL FROM heard),
steps AS (
    SELECT CAST(asked.entered AS DATE) AS cohort_date, asked.source, step,
           count(reached.time) AS users,
           median((epoch_us(reached.time) - epoch_us(asked.entered)) / 1e6) AS median_seconds
    FROM (SELECT user_id, entered, source, unnest([1, 2, 3, 4]) AS step FROM viewed) AS asked
    LEFT JOIN reached USING (user_id, step) GROUP BY ALL
)
SELECT cohort_date, source, step, users,
       users / nullif(lag(users) OVER (PARTITION BY cohort_date, source ORDER BY step), 0)
           AS conversion,
       median_seconds
FROM steps"""
