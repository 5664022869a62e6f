"""DuckDB reference SQL defining the expected results of the recipes in ``selecting``."""

from feedgauge.plans.etl_sql import build_slices_sql
from feedgauge.plans.shared_sql import (
    CTR,
    IN_REPORT_PERIOD,
    IN_TEST_PERIOD,
    IS_RECENT,
    IS_YESTERDAY,
    LIKES,
    LOG_CTES,
    UNIT_CTES,
    VIEWS,
)

FEED_LOG = (
    f"WITH {LOG_CTES} SELECT * EXCLUDE (event_date, ts, is_view, is_like) FROM feed"
)

MESSAGE_LOG = f"WITH {LOG_CTES} SELECT * EXCLUDE (event_date, ts) FROM sent"

SENDERS_BY_OS = """
SELECT os, count(DISTINCT user_id) AS senders, count(receiver_id) AS messages
FROM message_actions GROUP BY ALL"""

NEW_SLICE_TABLE = f"""
WITH {LOG_CTES}
SELECT event_date, dimension, count(*) AS slices FROM {build_slices_sql(IN_REPORT_PERIOD)} GROUP BY ALL"""

TWO_DAILY_LOADS = f"""
WITH {LOG_CTES} FROM {build_slices_sql("event_date IN (DATE '2022-09-17', DATE '2022-09-18')")}"""

MESSAGE_EDGES = f"WITH {LOG_CTES} SELECT time, user_id, receiver_id FROM sent"

POST_CTR = f"""
WITH {LOG_CTES}
SELECT post_id, {LIKES} AS likes, {VIEWS} AS views, {CTR} AS ctr FROM feed GROUP BY ALL"""

SOURCE_SLICES = f"""
WITH {LOG_CTES}
SELECT event_date, {VIEWS} AS views, {LIKES} AS likes, 'source' AS dimension,
       source AS dimension_value
FROM feed WHERE source IS NOT NULL GROUP BY ALL"""

FEED_DAYS_IN_ORDER = f"""
WITH {LOG_CTES}
SELECT event_date, count(DISTINCT user_id) AS dau, {VIEWS} AS views, {LIKES} AS likes, {CTR} AS ctr
FROM feed GROUP BY ALL ORDER BY event_date"""

NARROW_DAILY_COUNTERS = f"""
SELECT event_date, dau::INT AS dau, views::INT AS views, likes::INT AS likes
FROM ({FEED_DAYS_IN_ORDER})"""

CHARTED_FEED_DAYS = f"""
FROM ({FEED_DAYS_IN_ORDER}) WHERE {IN_REPORT_PERIOD} ORDER BY event_date OFFSET 1"""

EXPERIMENT_WEEK_FEED = f"{FEED_LOG} WHERE {IN_TEST_PERIOD}"

YESTERDAYS_FEED = f"{FEED_LOG} WHERE {IS_YESTERDAY}"

REPORT_DAYS_MESSAGES = f"{MESSAGE_LOG} WHERE {IN_REPORT_PERIOD}"

MONITORED_FEED = f"{FEED_LOG} WHERE {IS_RECENT}"

COMPARED_ARMS_FEED = f"{FEED_LOG} WHERE exp_group IN (1, 2)"

LAST_WEEKS_NEWCOMERS = f"""
WITH {LOG_CTES}
SELECT user_id, source, min(event_date) AS cohort_date
FROM feed GROUP BY ALL HAVING cohort_date = DATE '2022-09-12'"""

APP_USER_DAYS = f"""
WITH {LOG_CTES} SELECT event_date, user_id FROM feed UNION SELECT event_date, user_id FROM sent"""

APP_TIMELINE = (
    f"WITH {LOG_CTES} SELECT log_name, user_id, time, action, receiver_id FROM app"
)

FIRST_UNITS = f"""
WITH {LOG_CTES}, {UNIT_CTES} FROM units WHERE exp_group IN (1, 2) ORDER BY exp_group, user_id LIMIT 5"""
