"""DuckDB reference SQL defining the expected results of the recipes in ``joining``."""

from feedgauge.plans.etl_sql import USER_DAY_ACTIVITY
from feedgauge.plans.monitoring_sql import metric_series_sql
from feedgauge.plans.recipes.selecting_sql import LAST_WEEKS_NEWCOMERS
from feedgauge.plans.shared_sql import IS_YESTERDAY, LIKES, LOG_CTES, UNIT_CTES, VIEWS

TWO_WAY_USERS = """
SELECT user_id, count(receiver_id) AS sent,
       (SELECT count(*) FROM message_actions WHERE receiver_id = own.user_id) AS received
FROM message_actions AS own
WHERE user_id IN (SELECT receiver_id FROM message_actions) GROUP BY user_id"""

LIFETIME_ACTIVITY = f"""
WITH {LOG_CTES}
FROM (SELECT user_id, {VIEWS} AS views, {LIKES} AS likes FROM feed GROUP BY ALL)
FULL JOIN (SELECT user_id, count(receiver_id) AS messages FROM sent GROUP BY ALL) USING (user_id)"""

YESTERDAYS_PROFILES = f"FROM ({USER_DAY_ACTIVITY}) WHERE {IS_YESTERDAY}"

NEWCOMER_VISITS = f"""
WITH {LOG_CTES}
SELECT DISTINCT cohort.*, event_date
FROM ({LAST_WEEKS_NEWCOMERS}) AS cohort JOIN feed USING (user_id)"""

BOTH_PRODUCT_DAYS = f"""
WITH {LOG_CTES} SELECT event_date, user_id FROM feed INTERSECT SELECT event_date, user_id FROM sent"""

SAME_TIME_YESTERDAY = f"""
WITH {LOG_CTES}, series AS {metric_series_sql("app")}
SELECT now.metric, now.ts, now.value, old.value AS day_ago
FROM series AS now
LEFT JOIN series AS old ON old.metric = now.metric AND old.ts = now.ts - INTERVAL 1 DAY"""

UNITS_WITH_ARM_RATE = f"""
WITH {LOG_CTES}, {UNIT_CTES}
SELECT *, sum(likes) OVER arm / nullif(sum(views) OVER arm, 0) AS pooled_ctr
FROM units WINDOW arm AS (PARTITION BY exp_group)"""
