"""DuckDB reference SQL defining the expected results of the queries in ``etl``."""

from feedgauge.plans.shared_sql import (
    BEFORE_RUN_DATE,
    IS_YESTERDAY,
    LIKES,
    LOG_CTES,
    VIEWS,
    segments,
    total,
)

_COUNTERS = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)


def _message_activity_sql(condition: str) -> str:
    return f"""(
    SELECT event_date, user_id, age, gender, os,
           messages_received, messages_sent, users_received, users_sent
    FROM (SELECT event_date, user_id, age, gender, os,
                 count(receiver_id) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
          FROM sent WHERE {condition} GROUP BY ALL)
    JOIN (SELECT event_date, receiver_id AS user_id,
                 count(*) AS messages_received, count(DISTINCT sent.user_id) AS users_received
          FROM sent WHERE {condition} GROUP BY 1, 2) USING (event_date, user_id))"""


def _feed_activity_sql(condition: str) -> str:
    return f"""(
    SELECT event_date, user_id, age, gender, os, {VIEWS} AS views, {LIKES} AS likes
    FROM feed WHERE {condition} GROUP BY ALL)"""


def build_slices_sql(
    condition: str, dimensions: tuple[str, ...] = ("os", "gender", "age")
) -> str:
    """Build a subquery aggregating log rows matching ``condition`` by date and dimension value."""
    activity_sql = f"({_feed_activity_sql(condition)} UNION ALL BY NAME {_message_activity_sql(condition)})"
    sum_exprs = ", ".join(f"CAST({total(name)} AS INT) AS {name}" for name in _COUNTERS)
    return f"""(
    SELECT event_date, dimension, dimension_value, {sum_exprs}
    FROM {segments(activity_sql, dimensions)} WHERE dimension_value IS NOT NULL GROUP BY ALL)"""


def _parse_export_sql(log_name: str, schema: dict[str, str]) -> str:
    """Build a subquery parsing export lines into typed columns and the first validation error."""
    column_exprs, malformed_checks = [], []
    for position, (name, sql_type) in enumerate(schema.items(), start=1):
        raw_expr = f"nullif(parts[{position}], '\\N')"
        if sql_type == "VARCHAR":
            valid_expr = "true"
        elif sql_type == "TIMESTAMP":
            timestamp_expr = f"TRY_CAST({raw_expr} AS TIMESTAMP)"
            valid_expr = f"strftime({timestamp_expr}, '%Y-%m-%d %H:%M:%S') = {raw_expr}"
            valid_expr += f" AND year({timestamp_expr}) BETWEEN 1 AND 9999"
        else:
            valid_expr = f"regexp_full_match({raw_expr}, '-?[0-9]+')"
        column_exprs.append(
            f"CASE WHEN {valid_expr} THEN TRY_CAST({raw_expr} AS {sql_type}) END AS {name}"
        )
        malformed_checks.append(f"({name} IS NULL AND {raw_expr} IS NOT NULL)")
    return f"""(
    SELECT *, CASE WHEN len(parts) IS DISTINCT FROM {len(schema)} THEN 'field_count'
                   WHEN {" OR ".join(malformed_checks)} THEN 'bad_value'
                   WHEN user_id IS NULL OR time IS NULL THEN 'missing_key' END AS problem
    FROM (SELECT line_id, file_name, string_split(line, chr(9)) AS parts, {", ".join(column_exprs)}
          FROM export_lines WHERE log_name = '{log_name}'))"""


_FEED_FIELDS = {
    "user_id": "BIGINT",
    "post_id": "BIGINT",
    "time": "TIMESTAMP",
    "action": "VARCHAR",
    "age": "INT",
    "gender": "INT",
    "os": "VARCHAR",
    "source": "VARCHAR",
    "exp_group": "INT",
}
_MESSAGE_FIELDS = {
    "user_id": "BIGINT",
    "receiver_id": "BIGINT",
    "time": "TIMESTAMP",
    "age": "INT",
    "gender": "INT",
    "os": "VARCHAR",
}

INGEST_FEED_EXPORT = f"""
WITH judged AS (
    SELECT line_id,
           coalesce(problem, CASE WHEN action IN ('view', 'like') THEN NULL ELSE 'bad_action' END)
               AS reject_reason,
           {", ".join(_FEED_FIELDS)}
    FROM {_parse_export_sql("feed", _FEED_FIELDS)}
)
SELECT * FROM judged WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT line_id, reject_reason FROM judged WHERE reject_reason IS NOT NULL"""

INGEST_MESSAGE_EXPORT = f"""
SELECT file_name, count(*) - count(problem) AS accepted, count(problem) AS rejected,
       count(DISTINCT user_id) FILTER (problem IS NULL) AS senders,
       min(time) FILTER (problem IS NULL) AS first_time,
       max(time) FILTER (problem IS NULL) AS last_time
FROM {_parse_export_sql("messages", _MESSAGE_FIELDS)} GROUP BY ALL"""

LOG_QUALITY_REPORT = f"""
WITH {LOG_CTES}
SELECT log_name, event_date, count(*) AS row_count,
       count(*) - count(DISTINCT (user_id, post_id, receiver_id, time, action, age, gender, os,
                                  source, exp_group)) AS repeated_rows,
       count(*) FILTER (received_at > event_date + INTERVAL 37 HOUR) AS late_rows,
       count(*) FILTER (time > received_at) AS ahead_rows,
       count(*) FILTER (age IS NULL OR gender IS NULL OR os IS NULL) AS missing_attribute_rows,
       count(*) FILTER (is_view + is_like = 0 AND receiver_id IS NULL) AS uncounted_rows
FROM app GROUP BY ALL"""

COMPACT_FEED_LOG = f"""
WITH {LOG_CTES}
SELECT {", ".join(_FEED_FIELDS)}, event_date, min(received_at) AS received_at, count(*) AS copies
FROM feed GROUP BY ALL"""

FIRST_SEEN_UPSERT = f"""
WITH {LOG_CTES}
SELECT user_id, min(time) AS first_time, max(time) AS last_time,
       first(source ORDER BY time, source) FILTER (source IS NOT NULL) AS first_source,
       first(os ORDER BY time DESC, os) FILTER (os IS NOT NULL) AS last_os,
       count(*) AS events
FROM feed GROUP BY ALL"""

USER_ATTRIBUTE_HISTORY = f"""
WITH {LOG_CTES},
moments AS (
    SELECT user_id, time, age, gender, os, source, exp_group,
           dense_rank() OVER (ORDER BY age NULLS FIRST, gender NULLS FIRST, os NULLS FIRST,
                                       source NULLS FIRST, exp_group NULLS FIRST) AS state
    FROM feed
),
greatest_states AS (
    FROM moments QUALIFY row_number() OVER (PARTITION BY user_id, time ORDER BY state DESC) = 1
),
changes AS (
    FROM greatest_states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY user_id ORDER BY time)
)
SELECT user_id, row_number() OVER in_order AS version, time AS valid_from,
       lead(time) OVER in_order AS valid_to, age, gender, os, source, exp_group
FROM changes WINDOW in_order AS (PARTITION BY user_id ORDER BY time)"""

MESSAGES_BY_ARM = f"""
WITH {LOG_CTES}
SELECT event_date, exp_group, source, count(DISTINCT sent.user_id) AS senders,
       count(receiver_id) AS messages
FROM sent LEFT JOIN ({USER_ATTRIBUTE_HISTORY}) AS versions
    ON versions.user_id = sent.user_id AND time >= valid_from
    AND time < coalesce(valid_to, TIMESTAMP 'infinity')
GROUP BY ALL"""

USER_DAY_FEED = f"WITH {LOG_CTES} FROM {_feed_activity_sql(IS_YESTERDAY)}"

USER_DAY_MESSAGES = f"WITH {LOG_CTES} FROM {_message_activity_sql(IS_YESTERDAY)}"

USER_DAY_ACTIVITY = f"""
WITH {LOG_CTES}
SELECT coalesce(f.event_date, m.event_date) AS event_date,
       coalesce(f.user_id, m.user_id) AS user_id, coalesce(f.age, m.age) AS age,
       coalesce(f.gender, m.gender) AS gender, coalesce(f.os, m.os) AS os, {", ".join(_COUNTERS)}
FROM {_feed_activity_sql("true")} AS f FULL JOIN {_message_activity_sql("true")} AS m
  ON f.event_date = m.event_date AND f.user_id = m.user_id AND f.age IS NOT DISTINCT FROM m.age
 AND f.gender IS NOT DISTINCT FROM m.gender AND f.os IS NOT DISTINCT FROM m.os"""

USER_DAY_MESSAGES_FULL = f"""
WITH {LOG_CTES},
parties AS (
    SELECT event_date, user_id, receiver_id AS sent_to, NULL AS received_from FROM sent
    UNION ALL
    SELECT event_date, receiver_id, NULL, user_id FROM sent WHERE receiver_id IS NOT NULL
),
days AS (
    SELECT event_date, user_id,
           count(sent_to) AS messages_sent, count(DISTINCT sent_to) AS users_sent,
           count(received_from) AS messages_received,
           count(DISTINCT received_from) AS users_received
    FROM parties GROUP BY ALL
)
SELECT d.event_date, d.user_id, age, gender, os,
       messages_sent, users_sent, messages_received, users_received
FROM days AS d LEFT JOIN app AS a
  ON a.user_id = d.user_id AND a.event_date <= d.event_date
 AND (log_name = 'feed' OR a.event_date = d.event_date)
QUALIFY row_number() OVER (
    PARTITION BY d.event_date, d.user_id
    ORDER BY log_name DESC, time DESC, age DESC NULLS LAST, gender DESC NULLS LAST,
             os DESC NULLS LAST) = 1"""

SLICE_OS = f"WITH {LOG_CTES} FROM {build_slices_sql(IS_YESTERDAY, ('os',))}"

SLICE_GENDER = f"WITH {LOG_CTES} FROM {build_slices_sql(IS_YESTERDAY, ('gender',))}"

SLICE_AGE = f"WITH {LOG_CTES} FROM {build_slices_sql(IS_YESTERDAY, ('age',))}"

DAILY_SLICES = f"WITH {LOG_CTES} FROM {build_slices_sql(IS_YESTERDAY)}"

DAILY_SLICES_JOB = DAILY_SLICES

SLICES_BACKFILL = f"WITH {LOG_CTES} FROM {build_slices_sql(BEFORE_RUN_DATE)}"

SLICE_TABLE_SQL = f"""
SELECT CAST(date_trunc('week', event_date) AS DATE) AS week_start, dimension, dimension_value,
       count(*) AS days, {", ".join(f"{total(name)} AS {name}" for name in _COUNTERS)}
FROM ({SLICES_BACKFILL}) GROUP BY ALL"""

SLICES_LATE_UPSERT = f"""
WITH {LOG_CTES}
SELECT merged.*,
       CASE WHEN earlier.views IS NULL THEN 'inserted'
            WHEN earlier = merged THEN 'unchanged' ELSE 'updated' END AS status
FROM {build_slices_sql("true")} AS merged
LEFT JOIN {build_slices_sql("received_at < TIMESTAMP '2022-09-16 13:00:00'")} AS earlier
USING (event_date, dimension, dimension_value)"""

SLICES_SCHEDULED_RUNS = f"""
WITH {LOG_CTES},
winners AS (
    SELECT CAST(make_timestamp(epoch_us(scheduled_at)) AS DATE) - 1 AS day,
           make_timestamp(epoch_us(started_at)) AS start, run_id
    FROM job_runs WHERE job = 'slices' AND state = 'success'
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY start DESC, run_id DESC) = 1
)
SELECT seen.*, run_id
FROM {build_slices_sql("received_at <= (SELECT start FROM winners WHERE day = event_date)")} AS seen
JOIN winners ON day = event_date"""

SLICES_RECONCILIATION = f"""
WITH {LOG_CTES},
marked AS (
    SELECT *, EXISTS (FROM sent WHERE sent.receiver_id = app.user_id
                                  AND sent.event_date = app.event_date) AS got_a_message
    FROM app WHERE {BEFORE_RUN_DATE}
)
SELECT event_date, dimension,
       {VIEWS} AS log_views, count(dimension_value) FILTER (is_view = 1) AS slice_views,
       {LIKES} AS log_likes, count(dimension_value) FILTER (is_like = 1) AS slice_likes,
       count(receiver_id) AS log_messages,
       count(receiver_id) FILTER (got_a_message AND dimension_value IS NOT NULL) AS slice_messages,
       log_views = slice_views AND log_likes = slice_likes AND log_messages = slice_messages
           AS complete
FROM {segments("marked", ("os", "gender", "age"))} GROUP BY event_date, dimension"""
