"""Ad hoc SQL over the logs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from feedgauge.sources.inputs import Inputs

# Feed DAU and click-through rate for the eight UTC days before the run date.
FEED_AUDIENCE_SQL = """
SELECT date_from_unix_date(CAST(floor(unix_seconds(time) / 86400) AS INT)) AS event_date,
       count(DISTINCT user_id) AS dau,
       try_divide(count_if(action = 'like'), count_if(action = 'view')) AS ctr
FROM IDENTIFIER(:table)
WHERE time >= timestamp_seconds(86400L * (unix_date(:run_date) - 8))
  AND time < timestamp_seconds(86400L * unix_date(:run_date))
GROUP BY 1
"""

# Weekly rollup of daily slices registered as a table or view.
WEEKLY_SLICES_SQL = """
    SELECT date_sub(event_date, weekday(event_date)) AS week_start, dimension, dimension_value,
           count(*) AS days, sum(views) AS views, sum(likes) AS likes,
           sum(messages_received) AS messages_received, sum(messages_sent) AS messages_sent,
           sum(users_received) AS users_received, sum(users_sent) AS users_sent
    FROM IDENTIFIER(:table)
    GROUP BY ALL
"""


def run_sql(
    inputs: Inputs, query: str, table: str, run_date: date, **parameters: object
) -> DataFrame:
    """Run a parameterized query against the ``feed_actions`` and ``message_actions`` views.

    The query can reference ``IDENTIFIER(:table)``, ``:run_date`` and any extra ``parameters``.
    Spark binds them as values, which prevents SQL injection.
    """
    logs = {"feed_actions": inputs.feed, "message_actions": inputs.messages}
    if table not in logs:
        raise ValueError(f"Unknown log {table!r}; choose one of {', '.join(logs)}.")
    for name, log_df in logs.items():
        log_df.createOrReplaceTempView(name)
    return inputs.spark.sql(
        query, args={**parameters, "table": table, "run_date": run_date}
    )
