"""DuckDB reference SQL defining the expected results of the queries in ``monitoring``."""

from feedgauge.plans.reports_sql import DAILY_DIGEST
from feedgauge.plans.settings import DASHBOARD_LINK
from feedgauge.plans.shared_sql import (
    CTR,
    IN_COMPLETED_INTERVAL,
    IS_RECENT,
    LIKES,
    LOG_CTES,
    VIEWS,
    format_change_sql,
    round_half_even_sql,
    unpivot_metrics_sql,
    format_number_sql,
    percent_change,
    segments,
    total,
)

_FEED_METRICS = f"count(DISTINCT user_id) AS users_feed, {VIEWS} AS views, {LIKES} AS likes, {CTR} AS ctr"
_MESSAGE_METRICS = (
    "count(DISTINCT user_id) AS users_messenger, count(receiver_id) AS messages"
)
_TIME_COLUMNS = "ts, event_date, strftime(ts, '%H:%M') AS hm"


def metric_series_sql(relation: str, group_keys: str = "ts") -> str:
    """Build a subquery that aggregates feed and message events into six metrics by ``group_keys``."""
    return f"""(
    SELECT {group_keys},
           unnest(if(log_name = 'feed', ['users_feed', 'views', 'likes', 'ctr'],
                     ['users_messenger', 'messages'])) AS metric,
           unnest(if(log_name = 'feed',
                     [count(DISTINCT user_id), {total("is_view")}, {total("is_like")}, {CTR}],
                     [count(DISTINCT user_id), count(receiver_id)])) AS value
    FROM {relation} GROUP BY log_name, {group_keys})"""


def sigma_bands_sql(
    series: str,
    partition_keys: str = "metric",
    window: int = 6,
    sigmas: str = "3",
    ahead: int = 0,
) -> str:
    """Build a subquery adding the trailing mean, stddev, smoothed band and alert flag to ``series``."""
    return f"""(
    SELECT *, avg(mean + {sigmas} * sd) OVER around AS top,
           avg(mean - {sigmas} * sd) OVER around AS bottom,
           if(value - top > 1e-9 OR bottom - value > 1e-9, 1, 0) AS is_alert
    FROM (SELECT *, if(count(value) OVER past = {window}, avg(value) OVER past, NULL) AS mean,
                 if(count(value) OVER past = {window}, stddev_samp(value) OVER past, NULL) AS sd
          FROM {series}
          WINDOW past AS (PARTITION BY {partition_keys} ORDER BY ts
                          ROWS BETWEEN {window} PRECEDING AND 1 PRECEDING))
    WINDOW around AS (PARTITION BY {partition_keys} ORDER BY ts
                      ROWS BETWEEN {window // 2} PRECEDING AND {ahead} FOLLOWING))"""


def _with_pct_changes(series: str) -> str:
    previous_value = "lag(value) OVER (PARTITION BY metric ORDER BY ts)"
    return f"""(
    WITH series AS {series}
    SELECT series.*, {percent_change("value", previous_value)} AS prev_change_pct,
           {percent_change("value", "day_ago")} AS day_change_pct
    FROM series
    LEFT JOIN (SELECT metric, ts + INTERVAL 1 DAY AS ts, value AS day_ago FROM series)
    USING (metric, ts))"""


_RECENT_SERIES = metric_series_sql(f"app WHERE {IS_RECENT}")
_FULL_SERIES = metric_series_sql(f"app WHERE {IN_COMPLETED_INTERVAL}")
_IS_LATEST = "ts = max(ts) OVER (PARTITION BY metric)"
_ALERT_TEXT = f"""concat_ws(chr(10),
    'Alert: ' || metric || strftime(ts, ' at %H:%M UTC on %Y-%m-%d'),
    'Value: ' || {format_number_sql("value", 2)},
    'Against the preceding quarter-hour: ' || {format_change_sql("prev_change_pct")},
    'Against the same time yesterday: ' || {format_change_sql("day_change_pct")},
    'Dashboard: {DASHBOARD_LINK}')"""

ANOMALY_ALERT_JOB = f"""
WITH {LOG_CTES}
SELECT metric, ts, value, top, bottom, is_alert,
       {round_half_even_sql("prev_change_pct", 2)} AS prev_change_pct,
       {round_half_even_sql("day_change_pct", 2)} AS day_change_pct
FROM {_with_pct_changes(sigma_bands_sql(_RECENT_SERIES))} QUALIFY {_IS_LATEST}"""

NOTIFICATION_OUTBOX = f"""
WITH {LOG_CTES}
SELECT 'alert' AS kind, ts, metric, {_ALERT_TEXT} AS text
FROM {_with_pct_changes(sigma_bands_sql(_RECENT_SERIES))} WHERE is_alert = 1 AND ts >= DATE '2022-09-19'
UNION ALL
SELECT 'report', TIMESTAMP '2022-09-19 11:00:00', 'digest', text FROM ({DAILY_DIGEST})"""

FEED_METRICS_15MIN = f"""
WITH {LOG_CTES} SELECT {_TIME_COLUMNS}, {_FEED_METRICS} FROM feed WHERE {IS_RECENT} GROUP BY ALL"""

MESSAGE_METRICS_15MIN = f"""
WITH {LOG_CTES} SELECT {_TIME_COLUMNS}, {_MESSAGE_METRICS} FROM sent WHERE {IS_RECENT} GROUP BY ALL"""

METRIC_SERIES = f"WITH {LOG_CTES} SELECT metric, ts, value FROM {_RECENT_SERIES}"

METRIC_SERIES_15MIN = f"""
WITH {LOG_CTES}
FROM (SELECT {_TIME_COLUMNS}, {_FEED_METRICS} FROM feed WHERE {IN_COMPLETED_INTERVAL} GROUP BY ALL)
FULL JOIN (SELECT {_TIME_COLUMNS}, {_MESSAGE_METRICS} FROM sent WHERE {IN_COMPLETED_INTERVAL} GROUP BY ALL)
USING (ts, event_date, hm) ORDER BY ts"""

SIGMA_BANDS = f"""
WITH {LOG_CTES} SELECT metric, ts, value, mean, sd, top, bottom FROM {sigma_bands_sql(_FULL_SERIES, ahead=2)}"""

ANOMALY_FLAGS = (
    f"SELECT metric, ts, value, top, bottom, is_alert FROM ({ANOMALY_ALERT_JOB})"
)

ALERT_DEVIATIONS = f"""
WITH {LOG_CTES}
SELECT metric, ts, value, prev_change_pct, day_change_pct FROM {_with_pct_changes(_RECENT_SERIES)}"""

ALERT_REPLAY = f"""
WITH {LOG_CTES}
SELECT metric, ts, value, top, bottom, prev_change_pct, day_change_pct
FROM {_with_pct_changes(sigma_bands_sql(_FULL_SERIES))} WHERE is_alert = 1"""

ALERT_MESSAGES = f"""
SELECT metric, ts, {_ALERT_TEXT} AS text FROM ({ANOMALY_ALERT_JOB}) WHERE is_alert = 1"""

ALERT_MESSAGE_HISTORY = (
    f"SELECT metric, ts, {_ALERT_TEXT} AS text FROM ({ALERT_REPLAY})"
)

_MESSAGE_PARTS = """
messages AS (
    FROM outbox_entries
    QUALIFY row_number() OVER (PARTITION BY chat_id, kind, ts, metric
                               ORDER BY queued_at, entry_id) = 1
),
parts AS (
    SELECT entry_id, part_no, count(attempted_at) AS attempts,
           min(attempted_at) FILTER (outcome = 'sent') AS sent_at
    FROM (SELECT *, unnest(if(kind = 'report', [0, 1, 2, 3], [0, 1])) AS part_no FROM messages)
    LEFT JOIN (SELECT DISTINCT * EXCLUDE (recorded_at) FROM delivery_receipts)
        USING (chat_id, kind, ts, metric, part_no)
    GROUP BY ALL
)"""

OUTBOX_PARTS_DUE = f"""
WITH {_MESSAGE_PARTS}
SELECT chat_id, kind, CAST(ts AS TIMESTAMP) AS ts, metric,
       CAST(queued_at AS TIMESTAMP) AS queued_at, part_no, if(part_no = 0, text, NULL) AS text
FROM messages JOIN parts USING (entry_id) WHERE sent_at IS NULL"""

OUTBOX_DELIVERY_LOG = f"""
WITH {_MESSAGE_PARTS}
SELECT chat_id, kind, CAST(ts AS TIMESTAMP) AS ts, metric,
       CAST(queued_at AS TIMESTAMP) AS queued_at, text,
       CASE count(sent_at) WHEN count(*) THEN 'delivered' WHEN 0 THEN 'due' ELSE 'partial' END
           AS status,
       CAST(sum(attempts) AS BIGINT) AS attempts,
       CAST(count(*) - count(sent_at) AS INT) AS parts_due,
       min(part_no) FILTER (sent_at IS NULL) AS next_part,
       CAST(if(count(sent_at) = count(*), max(sent_at), NULL) AS TIMESTAMP) AS delivered_at
FROM messages JOIN parts USING (entry_id) GROUP BY ALL"""

SAME_TIME_ALERTS = f"""
WITH {LOG_CTES}
SELECT metric, ts, value, top, bottom
FROM {sigma_bands_sql(_FULL_SERIES, "metric, CAST(ts AS TIME)", window=7, sigmas="4")} WHERE is_alert = 1"""

OUTAGE_ALERTS = f"""
WITH {LOG_CTES},
calendar AS (
    SELECT log_name,
           unnest(generate_series(min(ts), TIMESTAMP '2022-09-19 16:15:00', INTERVAL 15 MINUTE))
               AS ts
    FROM app GROUP BY log_name
),
filled AS (SELECT *, user_id IS NULL AS is_empty FROM calendar LEFT JOIN app USING (log_name, ts))
SELECT metric, ts, value, is_empty, is_alert
FROM {sigma_bands_sql(metric_series_sql("filled", "ts, is_empty"))} WHERE is_empty OR is_alert = 1"""

ALERT_POLL_REPLAY = f"""
WITH {LOG_CTES},
runs AS (
    SELECT run_id, make_timestamp(epoch_us(started_at)) AS start
    FROM job_runs WHERE job = 'alerts' AND state = 'success'
),
scanned AS (
    SELECT *, unnest(range(CAST(CAST(start AS DATE) - 1 AS TIMESTAMP),
                           time_bucket(INTERVAL 15 MINUTE, start), INTERVAL 15 MINUTE)) AS ts
    FROM runs
),
seen AS (FROM scanned JOIN app USING (ts) WHERE received_at <= start)
SELECT run_id, metric, ts, value, is_alert
FROM {sigma_bands_sql(metric_series_sql("seen", "run_id, ts"), "run_id, metric")}
QUALIFY ts = max(ts) OVER (PARTITION BY run_id, metric)"""

_THRESHOLD_SWEEP_BANDS = " UNION ALL ".join(
    f"SELECT *, {window} AS window_size FROM {sigma_bands_sql('widths', 'metric, sigmas', window, 'sigmas')}"
    for window in (4, 6, 12, 24)
)

ALERT_THRESHOLD_SWEEP = f"""
WITH {LOG_CTES},
widths AS (SELECT *, unnest([2, 3, 4, 5]) AS sigmas FROM {_FULL_SERIES})
SELECT metric, sigmas, window_size, count(value + top) AS judged,
       count(*) FILTER (is_alert = 1 AND value > top) AS above,
       count(*) FILTER (is_alert = 1 AND value < bottom) AS below
FROM ({_THRESHOLD_SWEEP_BANDS}) GROUP BY ALL"""

ALERT_INCIDENTS = f"""
WITH alerts AS ({ALERT_REPLAY}),
starts AS (
    SELECT ts AS first_ts FROM (SELECT DISTINCT ts FROM alerts)
    QUALIFY coalesce(ts > lag(ts) OVER (ORDER BY ts) + INTERVAL 30 MINUTE, true)
)
SELECT first_ts, max(ts) AS last_ts, count(*) AS alerts,
       string_agg(DISTINCT metric, ',' ORDER BY metric) AS metrics
FROM alerts ASOF JOIN starts ON ts >= first_ts GROUP BY ALL"""

ALERT_DRILLDOWN = f"""
WITH {LOG_CTES},
verdicts AS (
    SELECT ts AS alert_ts, is_alert, lag(ts) OVER (ORDER BY ts) AS previous_ts
    FROM {sigma_bands_sql(_FULL_SERIES)} WHERE metric = 'views'
),
moves AS (
    SELECT alert_ts, dimension, dimension_value, count(*) FILTER (ts = alert_ts) AS views,
           count(*) FILTER (ts = previous_ts) AS previous_views
    FROM verdicts JOIN {segments("feed")} ON ts BETWEEN previous_ts AND alert_ts
    WHERE is_alert = 1 AND is_view = 1 GROUP BY ALL
)
SELECT * RENAME (alert_ts AS ts) FROM moves
QUALIFY row_number() OVER (
    PARTITION BY alert_ts, dimension
    ORDER BY abs(views - previous_views) DESC, dimension_value NULLS FIRST) = 1"""

_SEGMENT_SERIES = unpivot_metrics_sql("buckets", "users_feed", "views", "likes", "ctr")

SEGMENT_ALERTS = f"""
WITH {LOG_CTES},
buckets AS (
    SELECT dimension, dimension_value, ts, {_FEED_METRICS}
    FROM {segments("feed")} WHERE dimension_value IS NOT NULL AND {IN_COMPLETED_INTERVAL} GROUP BY ALL
)
SELECT dimension, dimension_value, metric, ts, value, top, bottom
FROM {sigma_bands_sql(_SEGMENT_SERIES, "dimension, dimension_value, metric")} WHERE is_alert = 1"""
