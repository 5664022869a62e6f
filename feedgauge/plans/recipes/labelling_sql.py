"""DuckDB reference SQL defining the expected results of the recipes in ``labelling``."""

from feedgauge.plans.shared_sql import (
    LIKES,
    LOG_CTES,
    VIEWS,
    round_half_even_sql,
    hash_bucket_sql,
)

ARRIVALS_BY_DATE = f"""
WITH {LOG_CTES}
SELECT event_date, CAST(received_at AS DATE) AS arrival_date, count(*) AS events
FROM feed GROUP BY ALL"""

MESSAGES_AT_MIDNIGHTS = f"""
WITH {LOG_CTES}
SELECT CAST(event_date AS TIMESTAMP) AS day_start, count(receiver_id) AS messages
FROM sent GROUP BY ALL"""

ARRIVALS_BY_QUARTER_HOUR = f"""
WITH {LOG_CTES}
SELECT time_bucket(INTERVAL 15 MINUTE, received_at) AS ts, count(*) AS events
FROM feed GROUP BY 1"""

DAILY_RHYTHM = f"""
WITH {LOG_CTES}
SELECT strftime(ts, '%H:%M') AS hm, {VIEWS} AS views, {LIKES} AS likes FROM feed GROUP BY ALL"""

USERS_BY_RECENCY = f"""
WITH {LOG_CTES}
SELECT CAST(DATE '2022-09-19' - last_day AS INT) AS days_ago, count(*) AS users
FROM (SELECT user_id, max(event_date) AS last_day FROM feed GROUP BY ALL) GROUP BY ALL"""

ROUNDED_MESSAGES_PER_SENDER = f"""
WITH {LOG_CTES}
SELECT event_date, {round_half_even_sql("count(receiver_id) / count(DISTINCT user_id)", 2)} AS avg_messages
FROM sent GROUP BY event_date"""

USER_BUCKETS = f"FROM {hash_bucket_sql('(SELECT DISTINCT user_id FROM feed_actions)')}"
