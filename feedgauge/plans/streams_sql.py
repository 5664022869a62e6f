"""DuckDB batch queries defining the expected streaming output once all input is processed."""

from feedgauge.plans.etl_sql import build_slices_sql
from feedgauge.plans.experiment_checks_sql import REGISTRY_CTES
from feedgauge.plans.monitoring_sql import sigma_bands_sql, metric_series_sql
from feedgauge.plans.shared_sql import CTR, LIKES, LOG_CTES, VIEWS, total

# On-time events in 15-minute windows that the watermark has closed. Only on-time events
# advance the watermark.
_CLOSED_WINDOWS_CTE = """
closed AS (
    FROM app WHERE time <= received_at AND received_at < ts + INTERVAL 20 MINUTE
    QUALIFY ts + INTERVAL 20 MINUTE <= max(time) OVER (PARTITION BY log_name)
)"""

STREAM_METRICS_15MIN = (
    f"WITH {LOG_CTES} SELECT metric, ts, value FROM {metric_series_sql('app')}"
)

STREAM_CLOSED_WINDOWS = f"""
WITH {LOG_CTES}, {_CLOSED_WINDOWS_CTE}
SELECT ts, count(DISTINCT user_id) AS users_feed, {VIEWS} AS views, {LIKES} AS likes, {CTR} AS ctr
FROM closed WHERE log_name = 'feed' GROUP BY ALL"""

STREAM_ALERTS = f"""
WITH {LOG_CTES}, {_CLOSED_WINDOWS_CTE}
SELECT metric, ts, value, top, bottom FROM {sigma_bands_sql(metric_series_sql("closed"))} WHERE is_alert = 1"""

STREAM_DAILY_SLICES = f"WITH {LOG_CTES} FROM {build_slices_sql('true')}"

STREAM_DEDUP_MESSAGES = f"""
WITH {LOG_CTES} SELECT DISTINCT user_id, receiver_id, time, age, gender, os FROM sent"""

STREAM_DAU_BOTH = f"""
WITH {LOG_CTES}
SELECT event_date, count(*) AS dau_both
FROM (SELECT event_date, user_id FROM feed INTERSECT SELECT event_date, user_id FROM sent)
GROUP BY ALL"""

STREAM_EXPERIMENT_MONITOR = f"""
WITH {REGISTRY_CTES}
SELECT experiment_id, if(treated, 'treatment', 'control') AS arm_role, count(*) AS users,
       {total("likes")} AS likes, {total("views")} AS views,
       sum(likes) / nullif(sum(views), 0) AS pooled_ctr, avg(ctr) AS mean_ctr
FROM enrolled GROUP BY ALL"""

STREAM_RETENTION = f"""
WITH {LOG_CTES}
SELECT cohort_date, count(DISTINCT user_id) AS new_users,
       count(DISTINCT user_id) FILTER (event_date = cohort_date + 1) AS day1_users,
       count(DISTINCT user_id) FILTER (event_date = cohort_date + 7) AS day7_users
FROM (SELECT *, min(event_date) OVER (PARTITION BY user_id) AS cohort_date FROM feed)
GROUP BY ALL"""
