"""DuckDB SQL equivalents of the monitoring jobs; see :mod:`feedgauge.plans.sql`."""

from feedgauge.plans.sql import ACTION_CTES, USER_VIEWS_AND_LIKES


def metric_series_cte(where: str = "true") -> str:
    """Build the ``series(ts, metric, value)`` CTE over the actions that match ``where``."""
    return f"""{ACTION_CTES},
feed_buckets AS (
    SELECT ts, count(DISTINCT user_id) AS users_feed, {USER_VIEWS_AND_LIKES} FROM feed WHERE {where} GROUP BY ts
),
message_buckets AS (
    SELECT ts, count(DISTINCT user_id) AS users_msg, count(reciever_id) AS reciver_msg
    FROM messages WHERE {where} GROUP BY ts
),
series AS (
    FROM feed_buckets UNPIVOT (value FOR metric IN (users_feed, views, likes))
    UNION ALL FROM message_buckets UNPIVOT (value FOR metric IN (users_msg, reciver_msg))
)"""


def anomaly_detection_cte(
    keys: str = "metric", order: str = "ts", ahead: int = 0
) -> str:
    """Build the ``judged`` CTE, which adds quartiles, band, direction and change to ``series``."""
    return f"""quartiles AS (
    SELECT *, CASE WHEN count(*) OVER earlier = 5 THEN list_sort(list(value) OVER earlier) END AS recent,
           recent[2]::DOUBLE AS q25, recent[4]::DOUBLE AS q75,
           abs(1 - value / nullif(last_value(value) OVER earlier, 0)) AS change
    FROM series WINDOW earlier AS (PARTITION BY {keys} ORDER BY {order} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
),
judged AS (
    SELECT *, avg(q25 - 4 * (q75 - q25)) OVER around AS low, avg(q75 + 4 * (q75 - q25)) OVER around AS up,
           CASE WHEN value > up THEN 'high' WHEN value < low THEN 'low' END AS direction
    FROM quartiles
    WINDOW around AS (PARTITION BY {keys} ORDER BY {order} ROWS BETWEEN 2 PRECEDING AND {ahead} FOLLOWING)
)"""


METRIC_ALERT_RUN = f"""
WITH {metric_series_cte("time >= TIMESTAMP '2022-07-02 00:00:00' AND time < TIMESTAMP '2022-07-03 19:15:00'")},
{anomaly_detection_cte()}
SELECT metric, ts, value, low, up, direction IS NOT NULL AS is_alert, change,
       printf('%s %s: current value %.2f, change from the previous value %s',
              CASE WHEN is_alert THEN 'ALERT' ELSE 'OK' END, metric, value::DOUBLE,
              coalesce(printf('%.2f%%', change * 100), 'unknown')) AS message
FROM judged QUALIFY ts = max(ts) OVER (PARTITION BY metric)
"""

FEED_BUCKET_METRICS = f"""
WITH {metric_series_cte()}
SELECT ts, ts::DATE AS event_date, strftime(ts, '%H:%M') AS hm, users_feed, views, likes FROM feed_buckets
"""

MESSAGE_BUCKET_METRICS = f"""
WITH {metric_series_cte()}
SELECT ts, ts::DATE AS event_date, strftime(ts, '%H:%M') AS hm, users_msg, reciver_msg FROM message_buckets
"""

BUCKET_METRICS_FILLED = f"""
WITH {metric_series_cte()},
grid AS (SELECT unnest(generate_series(min(ts), max(ts), INTERVAL 15 MINUTE)) AS ts FROM series)
SELECT ts, coalesce(f.users_feed, 0) AS users_feed, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
       coalesce(m.users_msg, 0) AS users_msg, coalesce(reciver_msg, 0) AS reciver_msg,
       f.users_feed IS NULL AS feed_silent, m.users_msg IS NULL AS messenger_silent
FROM grid LEFT JOIN feed_buckets AS f USING (ts) LEFT JOIN message_buckets AS m USING (ts)
"""

_SERVICES = f"""{ACTION_CTES},
actions AS (SELECT 'feed' AS service, ts, user_id, loaded_at FROM feed
            UNION ALL SELECT 'messenger', ts, user_id, loaded_at FROM messages)
"""

_OUTAGES = f"""{_SERVICES},
grid AS (
    SELECT unnest(['feed', 'messenger']) AS service, ts
    FROM (SELECT unnest(generate_series(min(ts), max(ts), INTERVAL 15 MINUTE)) AS ts FROM actions)
),
silent AS (
    SELECT *, ts - to_minutes(15 * row_number() OVER (PARTITION BY service ORDER BY ts)) AS run
    FROM grid ANTI JOIN actions USING (service, ts)
),
outages AS (
    SELECT service, min(ts) AS silent_from, max(ts) + INTERVAL 15 MINUTE AS ends,
           CASE WHEN ends <= (SELECT max(ts) FROM grid) THEN ends END AS silent_until, count(*) AS buckets
    FROM silent GROUP BY service, run
)"""


def _during(start: str, end: str) -> str:
    """Build the FROM and WHERE clauses that select the affected service's rows in ``[start, end)``."""
    return f"FROM actions WHERE actions.service = outages.service AND ts >= {start} AND ts < {end}"


SERVICE_OUTAGES = f"""
WITH {_OUTAGES}
SELECT service, silent_from, silent_until, buckets,
       nullif((SELECT count(*) {_during("silent_from - INTERVAL 15 MINUTE", "silent_from")}), 0) AS rows_before,
       nullif((SELECT count(*) {_during("ends", "ends + INTERVAL 15 MINUTE")}), 0) AS rows_after
FROM outages
"""

_HOUR_BEFORE = _during("silent_from - INTERVAL 1 HOUR", "silent_from")
_HOUR_AFTER = _during("ends", "ends + INTERVAL 1 HOUR")

SERVICE_OUTAGE_IMPACT = f"""
WITH {_OUTAGES}
SELECT service, silent_from, silent_until, buckets,
       (SELECT count(*) {_HOUR_BEFORE}) AS rows_before, (SELECT count(DISTINCT user_id) {_HOUR_BEFORE}) AS users_before,
       (SELECT count(*) {_HOUR_AFTER}) AS rows_after, (SELECT count(DISTINCT user_id) {_HOUR_AFTER}) AS users_after,
       (SELECT count(user_id) FROM (SELECT user_id {_HOUR_BEFORE} INTERSECT SELECT user_id {_HOUR_AFTER}))
           AS users_returned,
       (SELECT count(*) {_during("silent_from - INTERVAL 7 DAY", "ends - INTERVAL 7 DAY")}) AS rows_week_before
FROM outages
"""

GRACE_PERIOD_SWEEP = f"""
WITH {_SERVICES},
waits AS (
    SELECT *, loaded_at >= ts + to_minutes(15 + grace_minutes) AS late
    FROM (SELECT *, unnest([0, 5, 15, 30, 60, 180, 1440]) AS grace_minutes FROM actions)
)
SELECT service, grace_minutes, count(*) AS row_count, count(*) FILTER (late) AS late_rows,
       late_rows / row_count AS late_share, count(DISTINCT ts) FILTER (late) AS incomplete_buckets
FROM waits GROUP BY service, grace_minutes
"""

ANOMALY_BANDS = f"""
WITH {metric_series_cte()}, {anomaly_detection_cte(ahead=2)}
SELECT metric, ts, value, q25, q75, low, up FROM judged
"""

ANOMALY_BACKTEST = f"""
WITH {metric_series_cte()}, {anomaly_detection_cte()}
SELECT metric, ts, value, low, up, direction IS NOT NULL AS is_alert, change FROM judged
"""

ALERT_EPISODES = f"""
WITH {metric_series_cte()}, {anomaly_detection_cte()},
runs AS (
    SELECT *, row_number() OVER (PARTITION BY metric ORDER BY ts)
              - row_number() OVER (PARTITION BY metric, direction ORDER BY ts) AS run
    FROM judged
)
SELECT metric, min(ts) AS first_ts, max(ts) AS last_ts, direction, count(*) AS buckets,
       CASE direction WHEN 'high' THEN max(value) ELSE min(value) END AS peak
FROM runs WHERE direction IS NOT NULL GROUP BY metric, direction, run
"""

ALERT_PARAMETER_SWEEP = f"""
WITH {metric_series_cte()},
settings AS (SELECT *, unnest([1, 2, 3, 4, 6]) AS a FROM (SELECT *, unnest([3, 5, 7, 9, 13]) AS n FROM series)),
quartiles AS (
    SELECT *, CASE WHEN count(*) OVER earlier = n THEN quantile_cont(value::DOUBLE, [0.25, 0.75]) OVER earlier END AS q
    FROM settings WINDOW earlier AS (PARTITION BY metric, a, n ORDER BY ts ROWS BETWEEN n PRECEDING AND 1 PRECEDING)
),
bands AS (
    SELECT *, avg(q[1] - a * (q[2] - q[1])) OVER back AS low, avg(q[2] + a * (q[2] - q[1])) OVER back AS up
    FROM quartiles WINDOW back AS (PARTITION BY metric, a, n ORDER BY ts ROWS (n - 1) // 2 PRECEDING)
)
SELECT metric, a, n, count(low) AS checked, count(*) FILTER (value < low) AS alerts_low,
       count(*) FILTER (value > up) AS alerts_high
FROM bands GROUP BY ALL
"""

ANOMALY_BY_SEGMENT = f"""
WITH {ACTION_CTES},
cells AS (
    SELECT dimension, dimension_value, ts, count(DISTINCT user_id) AS users_feed, {USER_VIEWS_AND_LIKES}
    FROM (SELECT *, unnest(['os', 'gender', 'exp_group']) AS dimension,
                 unnest([os, gender::VARCHAR, exp_group::VARCHAR]) AS dimension_value
          FROM feed WHERE user_id IS NOT NULL)
    GROUP BY ALL
),
grid AS (
    SELECT *, unnest((SELECT list(DISTINCT ts) FROM cells)) AS ts
    FROM (SELECT DISTINCT dimension, dimension_value FROM cells WHERE dimension_value IS NOT NULL)
),
series AS (
    SELECT dimension, dimension_value, ts, unnest(['users_feed', 'views', 'likes']) AS metric,
           unnest([coalesce(users_feed, 0), coalesce(views, 0), coalesce(likes, 0)]) AS value
    FROM grid LEFT JOIN cells USING (dimension, dimension_value, ts)
),
{anomaly_detection_cte("dimension, dimension_value, metric")}
SELECT dimension, dimension_value, metric, ts, value, low, up FROM judged WHERE direction IS NOT NULL
"""

ALERT_TOP_USERS = f"""
WITH {metric_series_cte("user_id IS NOT NULL")}, {anomaly_detection_cte()},
contributions AS (
    SELECT action || 's' AS metric, ts, user_id, count(*) AS actions
    FROM feed WHERE user_id IS NOT NULL AND action IN ('view', 'like') GROUP BY ALL
)
SELECT metric, ts, (row_number() OVER (PARTITION BY metric, ts ORDER BY actions DESC, user_id))::INTEGER AS place,
       user_id, actions, value, actions / value AS share
FROM judged JOIN contributions USING (metric, ts) WHERE direction = 'high' QUALIFY place <= 3
"""

USER_DAILY_ANOMALIES = f"""
WITH {ACTION_CTES},
series AS (SELECT user_id, event_date, count(*) AS value FROM feed WHERE user_id IS NOT NULL GROUP BY ALL),
{anomaly_detection_cte("user_id", "event_date")}
SELECT user_id, event_date, value AS actions, low, up, direction FROM judged WHERE direction IS NOT NULL
"""
