"""DuckDB SQL fragments shared by the reference queries.

The SQL favors readability and shares no logic with the Spark code. It expects each input
table to be registered as a view of the same name.
"""

# Both logs with naive UTC timestamps, an event date and 0/1 indicators, plus their union.
LOG_CTES = """
feed AS (
    SELECT *, CAST(time AS DATE) AS event_date, time_bucket(INTERVAL 15 MINUTE, time) AS ts,
           CAST(action IS NOT DISTINCT FROM 'view' AS INT) AS is_view,
           CAST(action IS NOT DISTINCT FROM 'like' AS INT) AS is_like
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(time)) AS time,
                            make_timestamp(epoch_us(received_at)) AS received_at)
          FROM feed_actions)
),
sent AS (
    SELECT *, CAST(time AS DATE) AS event_date, time_bucket(INTERVAL 15 MINUTE, time) AS ts
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(time)) AS time,
                            make_timestamp(epoch_us(received_at)) AS received_at)
          FROM message_actions)
),
app AS (
    SELECT 'feed' AS log_name, * FROM feed
    UNION ALL BY NAME
    SELECT 'messages' AS log_name, *, 0 AS is_view, 0 AS is_like FROM sent
)"""

VIEWS = "CAST(sum(is_view) AS BIGINT)"
LIKES = "CAST(sum(is_like) AS BIGINT)"
CTR = "sum(is_like) / nullif(sum(is_view), 0)"

BEFORE_RUN_DATE = "event_date < DATE '2022-09-19'"
IS_YESTERDAY = "event_date = DATE '2022-09-18'"
IN_REPORT_PERIOD = "event_date BETWEEN DATE '2022-09-11' AND DATE '2022-09-18'"
IN_PRE_PERIOD = "event_date BETWEEN DATE '2022-08-27' AND DATE '2022-09-02'"
IN_TEST_PERIOD = "event_date BETWEEN DATE '2022-09-03' AND DATE '2022-09-09'"
IN_COMPLETED_INTERVAL = "time < TIMESTAMP '2022-09-19 16:30:00'"
IS_RECENT = f"time >= TIMESTAMP '2022-09-18 00:00:00' AND {IN_COMPLETED_INTERVAL}"

# Per-user metrics for each arm before (pre_units) and during (units) the experiment.
UNIT_CTES = f"""
pre_units AS (
    SELECT exp_group, user_id, {LIKES} AS likes, {VIEWS} AS views, {CTR} AS ctr
    FROM feed WHERE {IN_PRE_PERIOD} AND exp_group IS NOT NULL GROUP BY ALL
),
units AS (
    SELECT exp_group, user_id, {LIKES} AS likes, {VIEWS} AS views, {CTR} AS ctr
    FROM feed WHERE {IN_TEST_PERIOD} AND exp_group IS NOT NULL GROUP BY ALL
),
pairs(control_group, treatment_group) AS (VALUES (1, 2), (0, 3))"""


def total(value: str) -> str:
    return f"CAST(coalesce(sum({value}), 0) AS BIGINT)"


def round_half_even_sql(value: str, places: int) -> str:
    return f"(round_even(round(({value}) * {10**places}, 8), 0) / {10**places} + 0)"


def percent_change(value: str, baseline: str) -> str:
    return f"100 * ({value} - {baseline}) / nullif({baseline}, 0)"


def format_number_sql(value: str, places: int) -> str:
    return (
        f"coalesce(printf('%.{places}f', {round_half_even_sql(value, places)}), 'n/a')"
    )


def format_change_sql(percent: str) -> str:
    return f"coalesce(printf('%+.2f%%', {round_half_even_sql(percent, 2)}), 'n/a')"


def segments(
    table: str, dimensions: tuple[str, ...] = ("os", "gender", "age", "source")
) -> str:
    """Return SQL that unpivots ``dimensions`` into name and string value rows, keeping nulls."""
    selects = [
        f"SELECT *, '{name}' AS dimension, CAST({name} AS VARCHAR) AS dimension_value FROM {table}"
        for name in dimensions
    ]
    return f"({' UNION ALL '.join(selects)})"


def unpivot_metrics_sql(table: str, *metrics: str) -> str:
    """Return SQL that unpivots ``metrics`` into ``metric`` and ``value`` (double) columns."""
    selects = [
        f"SELECT *, '{name}' AS metric, CAST({name} AS DOUBLE) AS value FROM {table}"
        for name in metrics
    ]
    return f"({' UNION ALL '.join(selects)})"


def _incomplete_beta_sql(x: str, a: str, b: str) -> str:
    """Return SQL for the regularized incomplete beta (continued fraction, DLMF 8.17.22)."""
    term = f"""CASE WHEN k % 2 = 0
        THEN (k // 2) * ({b} - k // 2) * {x} / (({a} + k - 1) * ({a} + k))
        ELSE -({a} + k // 2) * ({a} + {b} + k // 2) * {x} / (({a} + k - 1) * ({a} + k)) END"""
    fraction = f"""list_reduce(list_transform(range(600, 0, -1), lambda k: {term}),
        lambda rest, d: d / (1 + rest))"""
    log_beta = f"(lgamma({a}) + lgamma({b}) - lgamma({a} + {b}))"
    return (
        f"pow({x}, {a}) * pow(1 - {x}, {b}) * exp(-{log_beta}) / {a} / (1 + {fraction})"
    )


def two_sided_normal_p_value_sql(z: str) -> str:
    """Return SQL for a two-sided normal p-value (power series or Laplace's continued fraction)."""
    series = f"""list_sum(list_transform(range(60),
        lambda k: pow({z} / sqrt(2), 2 * k + 1) / gamma(k + 1.5)))"""
    fraction = f"""list_reduce(CAST(range(400, 0, -1) AS DOUBLE[]),
        lambda rest, k: k / ({z} + rest))"""
    return f"""CASE WHEN {z} < 2 THEN 1 - exp(-{z} * {z} / 2) * {series}
        ELSE sqrt(2 / pi()) * exp(-{z} * {z} / 2) / ({z} + {fraction}) END"""


def welch(samples: str, group_by: str) -> str:
    """Return SQL for Welch's t-test per group; ``samples`` needs ``treated`` and ``value``."""
    return f"""(
    SELECT *, CASE WHEN t * t < 3
        THEN 1 - {_incomplete_beta_sql("(t * t / (df + t * t))", "0.5", "(df / 2)")}
        ELSE {_incomplete_beta_sql("(df / (df + t * t))", "(df / 2)", "0.5")} END AS p_value
    FROM (
        SELECT *, mean_treatment - mean_control AS difference,
               (mean_control - mean_treatment) / sqrt(nullif(e0 + e1, 0)) AS t,
               pow(nullif(e0 + e1, 0), 2)
                   / (e0 * e0 / (n_control - 1) + e1 * e1 / (n_treatment - 1)) AS df
        FROM (
            SELECT {group_by},
                   count(value) FILTER (NOT treated) AS n_control,
                   count(value) FILTER (treated) AS n_treatment,
                   avg(value) FILTER (NOT treated) AS mean_control,
                   avg(value) FILTER (treated) AS mean_treatment,
                   round(var_samp(value) FILTER (NOT treated), 24) / n_control AS e0,
                   round(var_samp(value) FILTER (treated), 24) / n_treatment AS e1
            FROM {samples} GROUP BY {group_by})))"""


def mann_whitney(samples: str, group_by: str) -> str:
    """Return SQL for the Mann-Whitney U test per group, using mid-ranks for ties.

    ``samples`` needs ``treated`` and ``value`` columns.
    """
    return f"""(
    SELECT {group_by}, n_control, n_treatment, u, {two_sided_normal_p_value_sql("z")} AS p_value
    FROM (
        SELECT {group_by},
               count(value) FILTER (NOT treated) AS n_control,
               count(value) FILTER (treated) AS n_treatment,
               count(value) AS n,
               coalesce(sum(mid_rank) FILTER (NOT treated AND value IS NOT NULL), 0)
                   - n_control * (n_control + 1) / 2 AS u,
               sum(tied * tied - 1) FILTER (value IS NOT NULL) AS ties,
               CASE WHEN least(n_control, n_treatment) >= 2 AND min(value) < max(value)
                   THEN greatest(abs(u - n_control * n_treatment / 2) - 0.5, 0)
                        / sqrt(n_control * n_treatment / 12 * (n + 1 - ties / (n * (n - 1))))
               END AS z
        FROM (
            SELECT *, count(*) OVER (PARTITION BY {group_by}, round(value, 13)) AS tied,
                   rank() OVER (PARTITION BY {group_by} ORDER BY round(value, 13) NULLS LAST)
                       + (tied - 1) / 2 AS mid_rank
            FROM {samples})
        GROUP BY {group_by}))"""


# The five prime constants of the XXH64 hash.
_XXH64_PRIMES = (
    11400714785074694791,
    14029467366897019727,
    1609587929392839161,
    9650029242287828579,
    2870177450012600261,
)


def hash_bucket_sql(table: str) -> str:
    """Return SQL adding ``bucket``: XXH64(user_id, seed 0) modulo 50, in 128-bit arithmetic."""
    p1, p2, p3, p4, p5 = (f"{prime}::UHUGEINT" for prime in _XXH64_PRIMES)
    steps = [
        f"h * {p2}",
        "(h << 31) | (h >> 33)",
        f"xor(h * {p1}, {p5} + 8::UHUGEINT)",
        "(h << 27) | (h >> 37)",
        f"h * {p1} + {p4}",
        f"xor(h, h >> 33) * {p2}",
        f"xor(h, h >> 29) * {p3}",
        "xor(h, h >> 32)",
    ]
    unsigned_id = f"CAST((user_id::HUGEINT + {2**64}) % {2**64} AS UHUGEINT)"
    hash_sql = f"(SELECT *, {unsigned_id} AS h FROM {table})"
    for step in steps:
        hash_sql = (
            f"(SELECT * REPLACE (({step}) % {2**64}::UHUGEINT AS h) FROM {hash_sql})"
        )
    return f"(SELECT * EXCLUDE (h), CAST(h % 50::UHUGEINT AS INT) AS bucket FROM {hash_sql})"
