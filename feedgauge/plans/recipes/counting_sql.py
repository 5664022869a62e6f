"""DuckDB reference SQL defining the expected results of the recipes in ``counting``."""

from feedgauge.plans.etl_sql import USER_DAY_ACTIVITY
from feedgauge.plans.shared_sql import CTR, LIKES, LOG_CTES, VIEWS, total

MESSAGES_PER_USER = """
SELECT user_id, count(receiver_id) AS messages FROM message_actions GROUP BY ALL"""

ENGAGEMENT_BY_PROFILE = f"""
WITH {LOG_CTES}
SELECT event_date, age, gender, os, {VIEWS} AS views, {LIKES} AS likes FROM feed GROUP BY ALL"""

POST_REACH = (
    "SELECT post_id, count(DISTINCT user_id) AS users FROM feed_actions GROUP BY ALL"
)

DAILY_COUNTER_TOTALS = f"""
SELECT event_date, {total("COLUMNS(* EXCLUDE (event_date, user_id, age, gender, os))")}
FROM ({USER_DAY_ACTIVITY}) GROUP BY event_date"""

FIRST_DAYS = f"""
WITH {LOG_CTES} SELECT user_id, source, min(event_date) AS cohort_date FROM feed GROUP BY ALL"""

MEAN_USER_CTR_BY_SOURCE = f"""
WITH {LOG_CTES}
SELECT source, avg(ctr) AS mean_ctr
FROM (SELECT source, user_id, {CTR} AS ctr FROM feed GROUP BY ALL) GROUP BY ALL"""

POOLED_CTR_BY_SOURCE = f"""
WITH {LOG_CTES}
SELECT source, {LIKES} AS likes, {VIEWS} AS views, {CTR} AS ctr FROM feed GROUP BY ALL"""

USER_DEVICES = "SELECT DISTINCT user_id, os FROM feed_actions"

COHORT_SIZES = (
    f"SELECT cohort_date, source, count(*) AS members FROM ({FIRST_DAYS}) GROUP BY ALL"
)

VISIT_FREQUENCY = f"""
WITH {LOG_CTES}
SELECT active_days, count(*) AS users
FROM (SELECT user_id, count(DISTINCT event_date) AS active_days FROM feed GROUP BY ALL)
GROUP BY ALL"""

ENGAGEMENT_BY_EACH_DIMENSION = f"""
WITH {LOG_CTES}
SELECT event_date, if(dimension = 'os', os, NULL) AS os,
       if(dimension = 'gender', gender, NULL) AS gender, if(dimension = 'age', age, NULL) AS age,
       dimension, {VIEWS} AS views, {LIKES} AS likes
FROM (SELECT *, unnest(['os', 'gender', 'age']) AS dimension FROM feed) GROUP BY 1, 2, 3, 4, 5"""
