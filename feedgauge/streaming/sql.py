"""DuckDB SQL for the streaming jobs' expected output after all input is processed; see :mod:`feedgauge.plans.sql`."""

from feedgauge.plans.etl.sql import DAILY_SLICES_BACKFILL
from feedgauge.plans.experiments.sql import EXPERIMENT_USERS
from feedgauge.plans.monitoring.sql import anomaly_detection_cte, metric_series_cte
from feedgauge.plans.sql import (
    ACTION_CTES,
    USER_VIEWS_AND_LIKES,
    VIEWS_AND_LIKES,
    sum_columns_sql,
)

_ON_TIME = "loaded_at < ts + INTERVAL 45 MINUTE"

STREAM_BUCKET_COUNTS = f"""
WITH {ACTION_CTES}
SELECT ts, {USER_VIEWS_AND_LIKES}, count(reciever_id) AS reciver_msg
FROM (FROM feed UNION ALL BY NAME FROM messages) GROUP BY ts
"""

STREAM_BUCKET_USERS = f"""
WITH {ACTION_CTES}
SELECT ts, count(DISTINCT user_id) FILTER (in_feed) AS users_feed,
       count(DISTINCT user_id) FILTER (NOT in_feed) AS users_msg, count(DISTINCT user_id) AS users_app
FROM (SELECT ts, user_id, true AS in_feed FROM feed UNION ALL SELECT ts, user_id, false FROM messages)
WHERE user_id IS NOT NULL GROUP BY ts
"""

STREAM_LATE_ROWS = f"""
WITH {ACTION_CTES}
SELECT ts, count(*) FILTER ({_ON_TIME}) AS on_time_rows, count(*) - on_time_rows AS late_rows,
       count(user_id) FILTER ({_ON_TIME} AND action = 'view') AS views,
       count(user_id) FILTER ({_ON_TIME} AND action = 'like') AS likes
FROM feed GROUP BY ts
"""

STREAM_METRIC_ALERTS = f"""
WITH {metric_series_cte(_ON_TIME)}, {anomaly_detection_cte()}
SELECT metric, ts, value, low, up FROM judged WHERE direction IS NOT NULL
"""

STREAM_DAILY_FEED = f"""
WITH {ACTION_CTES}
SELECT event_date, user_id, gender, age, os, {VIEWS_AND_LIKES} FROM feed WHERE user_id IS NOT NULL GROUP BY ALL
"""

STREAM_DAILY_SLICES = DAILY_SLICES_BACKFILL

STREAM_ACTIVE_USERS = f"""
WITH {ACTION_CTES},
users AS (SELECT list(DISTINCT event_date) AS own FROM feed WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT event_date, count(*) AS dau, count(*) FILTER (event_date = list_min(own)) AS new_users,
       count(*) FILTER (list_contains(own, event_date - 1)) AS from_day_before
FROM (SELECT own, unnest(own) AS event_date FROM users) GROUP BY event_date
"""

STREAM_EXPERIMENT_MONITOR = f"""
WITH {EXPERIMENT_USERS}
SELECT experiment_id, arm, count(*) AS users, {sum_columns_sql("views", "likes")},
       sum(likes) / nullif(sum(views), 0) AS global_ctr, avg(ctr) AS mean_ctr
FROM members GROUP BY experiment_id, arm
"""

STREAM_FEED_DEDUPE = f"""
WITH {ACTION_CTES}
SELECT event_date, count(*) AS actions, count(DISTINCT user_id) AS users, {VIEWS_AND_LIKES}
FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM feed) GROUP BY event_date
"""
