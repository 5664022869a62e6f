"""DuckDB reference SQL defining the expected results of the recipes in ``trends``."""

from feedgauge.plans.monitoring_sql import sigma_bands_sql
from feedgauge.plans.recipes.selecting_sql import FEED_DAYS_IN_ORDER
from feedgauge.plans.shared_sql import (
    format_change_sql,
    round_half_even_sql,
    unpivot_metrics_sql,
    format_number_sql,
    percent_change,
)

_SERIES = f"""
WITH days AS ({FEED_DAYS_IN_ORDER}),
series AS (
    SELECT CAST(event_date AS TIMESTAMP) AS ts, metric, value
    FROM {unpivot_metrics_sql("days", "dau", "views", "likes", "ctr")}
)"""

PREVIOUS_DAY = f"""
{_SERIES} SELECT *, lag(value) OVER (PARTITION BY metric ORDER BY ts) AS previous FROM series"""

DAILY_CHANGE = f"""
SELECT *, {round_half_even_sql(percent_change("value", "previous"), 2)} AS change_pct FROM ({PREVIOUS_DAY})"""

DAILY_CHANGE_TEXTS = f"""
SELECT ts, metric,
       metric || ': ' || {format_number_sql("value", 2)}
           || ' (' || {format_change_sql("change_pct")} || ')' AS text
FROM ({DAILY_CHANGE})"""

TRAILING_MEAN = (
    f"{_SERIES} SELECT ts, metric, value, mean FROM {sigma_bands_sql('series')}"
)

TRAILING_DEVIATION = (
    f"{_SERIES} SELECT ts, metric, value, sd FROM {sigma_bands_sql('series')}"
)

STANDARD_SCORES = f"""
{_SERIES} SELECT ts, metric, value, if(sd > 1e-14, (value - mean) / sd, NULL) AS score
FROM {sigma_bands_sql("series")}"""

SMOOTHED_TREND = f"""
{_SERIES}
SELECT *, avg(value) OVER (PARTITION BY metric ORDER BY ts ROWS BETWEEN 3 PRECEDING AND 2 FOLLOWING)
       AS smoothed
FROM series"""

UNUSUAL_DAYS = f"{_SERIES} SELECT * EXCLUDE (mean, sd) FROM {sigma_bands_sql('series')}"

FIRST_AND_LATEST = f"""
{_SERIES}
SELECT metric, first(value ORDER BY ts) AS first_value, last(value ORDER BY ts) AS latest_value
FROM series GROUP BY ALL"""

TWO_LATEST_DAYS = f"""
{_SERIES} FROM series QUALIFY row_number() OVER (PARTITION BY metric ORDER BY ts DESC) <= 2"""
