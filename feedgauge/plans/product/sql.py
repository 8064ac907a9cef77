"""DuckDB reference queries for the product analytics jobs; see :mod:`feedgauge.plans.sql`."""

from feedgauge.plans.sql import ACTION_CTES, VIEWS_AND_LIKES, normal_p, sum_columns_sql

_DAYS = f"""{ACTION_CTES},
days AS (
    SELECT event_date, count(DISTINCT user_id) AS users, {VIEWS_AND_LIKES}, likes / nullif(views, 0) AS ctr
    FROM feed GROUP BY event_date
)"""

# Date spine: one row per user per day, from their first active day to the last day with any active user.
_USER_CALENDAR = f"""{ACTION_CTES},
visits AS (SELECT DISTINCT user_id, event_date, week_start, true AS active FROM feed WHERE user_id IS NOT NULL),
cohorts AS (SELECT user_id, min(event_date) AS cohort_date FROM visits GROUP BY user_id),
ages AS (
    SELECT *, unnest(generate_series(0, (SELECT max(event_date) FROM visits) - cohort_date))::INTEGER AS day_number
    FROM cohorts
),
sources AS (
    SELECT user_id, first(source ORDER BY time, source) AS source
    FROM feed WHERE source IN ('ads', 'organic') GROUP BY user_id
),
user_calendar AS (
    FROM (SELECT *, cohort_date + day_number AS event_date FROM ages)
    LEFT JOIN visits USING (user_id, event_date) LEFT JOIN sources USING (user_id)
)"""

_SERVICE_VISITS = f"""{ACTION_CTES},
visits AS (
    SELECT DISTINCT * FROM (
        SELECT unnest(['feed', 'app']) AS service, user_id, event_date FROM feed
        UNION ALL SELECT unnest(['messenger', 'app']), user_id, event_date FROM messages)
    WHERE user_id IS NOT NULL
)"""

DAILY_REPORT_RUN = f"""
WITH {_DAYS}
SELECT *, event_date = DATE '2022-07-02' AS is_report_day,
       CASE WHEN is_report_day THEN concat_ws(
           chr(10), 'News feed on ' || event_date, 'Active users: ' || users, 'Views: ' || views, 'Likes: ' || likes,
           'CTR: ' || coalesce(printf('%.2f', ctr), 'unknown')) END AS message
FROM days WHERE event_date BETWEEN DATE '2022-06-25' AND DATE '2022-07-02'
"""

REPORT_USER_TOTALS = f"""
WITH {ACTION_CTES}
SELECT user_id, {VIEWS_AND_LIKES} FROM feed WHERE event_date = DATE '2022-07-02' GROUP BY user_id
"""

DAILY_FEED_SERIES = f"""
WITH {_DAYS},
series AS (
    SELECT event_date, unnest(['users', 'views', 'likes', 'ctr']) AS metric, unnest([users, views, likes, ctr]) AS value
    FROM days
)
SELECT series.*, earlier.value AS week_before, series.value / nullif(earlier.value, 0) AS week_ratio
FROM series LEFT JOIN series AS earlier ON earlier.metric = series.metric AND earlier.event_date = series.event_date - 7
"""

PRODUCT_DASHBOARD_REFRESH = f"""
WITH {_USER_CALENDAR},
days AS (SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS today FROM visits)
SELECT today AS event_date,
       (SELECT count(DISTINCT user_id) FROM visits WHERE visits.event_date = today) AS dau,
       (SELECT count(DISTINCT user_id) FROM visits WHERE visits.event_date BETWEEN today - 6 AND today) AS wau,
       (SELECT count(DISTINCT user_id) FROM visits WHERE visits.event_date BETWEEN today - 29 AND today) AS mau,
       (SELECT count(*) FROM cohorts WHERE cohort_date = today) AS new_users,
       (SELECT count(active) / nullif(count(*), 0) FROM user_calendar
        WHERE cohort_date = today AND day_number = 1) AS retention_d1,
       (SELECT count(active) / nullif(count(*), 0) FROM user_calendar
        WHERE cohort_date = today AND day_number = 7) AS retention_d7
FROM days
"""

OPERATIONS_DASHBOARD_REFRESH = f"""
WITH {ACTION_CTES},
hours AS (
    SELECT date_trunc('hour', time) AS hour_start, kind, count(*) AS events, count(DISTINCT user_id) AS users
    FROM (SELECT time, user_id, CASE WHEN action IN ('view', 'like') THEN action ELSE 'other' END AS kind FROM feed
          UNION ALL SELECT time, user_id, 'message' FROM messages)
    GROUP BY ALL
)
SELECT hours.*, coalesce(d.events, 0) AS events_day_before, coalesce(w.events, 0) AS events_week_before
FROM hours
LEFT JOIN hours AS d ON d.kind = hours.kind AND d.hour_start = hours.hour_start - INTERVAL 24 HOUR
LEFT JOIN hours AS w ON w.kind = hours.kind AND w.hour_start = hours.hour_start - INTERVAL 168 HOUR
"""

ACTIVITY_CUBE = f"""
WITH {ACTION_CTES}
SELECT event_date,
       coalesce(nullif(concat_ws(',',
           CASE grouping(gender) WHEN 0 THEN 'gender' END, CASE grouping(age) WHEN 0 THEN 'age' END,
           CASE grouping(os) WHEN 0 THEN 'os' END, CASE grouping(source) WHEN 0 THEN 'source' END
       ), ''), 'all') AS grouped_by,
       gender, age, os, source, count(DISTINCT user_id) AS users, {VIEWS_AND_LIKES}, likes / nullif(views, 0) AS ctr
FROM feed GROUP BY event_date, CUBE (gender, age, os, source)
"""

TOP_POSTS_DAILY = f"""
WITH {ACTION_CTES},
posts AS (
    SELECT event_date, post_id, {VIEWS_AND_LIKES}, count(DISTINCT user_id) FILTER (action = 'view') AS viewers
    FROM feed WHERE post_id IS NOT NULL GROUP BY ALL
)
SELECT event_date,
       (row_number() OVER (PARTITION BY event_date ORDER BY views DESC, likes DESC, post_id))::INTEGER AS place,
       post_id, views, likes, viewers, likes / views AS ctr
FROM posts WHERE views > 0 QUALIFY place <= 10
"""

APP_AUDIENCE_DAILY = f"""
WITH {ACTION_CTES},
user_days AS (
    SELECT event_date, user_id, {VIEWS_AND_LIKES}, count(*) FILTER (service = 'messenger') AS messages_sent,
           CASE count(DISTINCT service) WHEN 2 THEN 'both' ELSE min(service) || '_only' END AS audience
    FROM (SELECT 'feed' AS service, event_date, user_id, action FROM feed
          UNION ALL SELECT 'messenger', event_date, user_id, NULL FROM messages)
    WHERE user_id IS NOT NULL GROUP BY event_date, user_id
)
SELECT event_date, audience, count(*) AS users, count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS user_share,
       {sum_columns_sql("views", "likes", "messages_sent")}
FROM user_days GROUP BY event_date, audience
"""

CALENDAR_ACTIVE_USERS = f"""
WITH {_SERVICE_VISITS}
SELECT service, period, date_trunc(period, event_date)::DATE AS period_start, count(DISTINCT user_id) AS users,
       count(*) AS user_days, user_days / users AS days_per_user
FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM visits) GROUP BY service, period, period_start
"""

ACTIVE_USERS_EXACT = f"""
WITH {_SERVICE_VISITS}
SELECT service, days.event_date,
       count(DISTINCT user_id) FILTER (visits.event_date = days.event_date) AS dau,
       count(DISTINCT user_id) FILTER (days.event_date - visits.event_date BETWEEN 0 AND 6) AS wau,
       count(DISTINCT user_id) FILTER (days.event_date - visits.event_date BETWEEN 0 AND 29) AS mau
FROM (SELECT DISTINCT service, event_date FROM visits) AS days JOIN visits USING (service) GROUP BY ALL
"""

WEEKLY_AUDIENCE_FLOW = f"""
WITH {_USER_CALENDAR},
weeks AS (SELECT generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)::DATE[] FROM visits),
user_weeks AS (
    SELECT unnest((FROM weeks)) AS week_start, own FROM (SELECT list(week_start) AS own FROM visits GROUP BY user_id)
),
states AS (
    SELECT week_start, list_contains(own, week_start) AS here, list_contains(own, week_start - 7) AS was_here,
           list_min(own) < week_start AS known
    FROM user_weeks
)
SELECT week_start, count(*) FILTER (here) AS active_users, count(*) FILTER (here AND NOT known) AS new_users,
       count(*) FILTER (here AND was_here) AS retained_users,
       count(*) FILTER (here AND known AND NOT was_here) AS returned_users,
       count(*) FILTER (was_here AND NOT here) AS lost_users
FROM states GROUP BY week_start
"""

ACTIVE_DAYS_DISTRIBUTION = f"""
WITH {ACTION_CTES},
user_months AS (
    SELECT date_trunc('month', event_date)::DATE AS month_start, user_id,
           count(DISTINCT event_date)::INTEGER AS active_days, {VIEWS_AND_LIKES}
    FROM feed WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT month_start, active_days, count(*) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS user_share,
       {sum_columns_sql("views", "likes")}, sum(likes) / nullif(sum(views), 0) AS ctr
FROM user_months GROUP BY month_start, active_days
"""

RETENTION_COHORT_DAILY = f"""
WITH {_USER_CALENDAR}
SELECT cohort_date, day_number, count(*) AS cohort_size, count(active) AS retained, retained / cohort_size AS retention
FROM user_calendar GROUP BY cohort_date, day_number
"""

RETENTION_ADS_VS_ORGANIC = f"""
WITH {_USER_CALENDAR}
SELECT day_number,
       count(*) FILTER (source = 'ads') AS ads_users, count(active) FILTER (source = 'ads') AS ads_retained,
       ads_retained / nullif(ads_users, 0) AS ads_retention,
       count(*) FILTER (source = 'organic') AS organic_users,
       count(active) FILTER (source = 'organic') AS organic_retained,
       organic_retained / nullif(organic_users, 0) AS organic_retention, ads_retention - organic_retention AS gap
FROM user_calendar WHERE source IS NOT NULL GROUP BY day_number
"""

RETENTION_SOURCE_TEST = f"""
WITH {_USER_CALENDAR},
strata AS (
    SELECT day_number, cohort_date, count(*) FILTER (source = 'ads') AS a, count(*) FILTER (source = 'organic') AS o,
           count(*)::DOUBLE AS n, count(active)::DOUBLE AS r, count(active) FILTER (source = 'ads') AS ads_back
    FROM user_calendar WHERE source IS NOT NULL GROUP BY day_number, cohort_date HAVING a > 0 AND o > 0
),
days AS (
    SELECT day_number, count(a) AS cohorts, coalesce(sum(ads_back), 0)::BIGINT AS observed,
           coalesce(sum(a * r / n), 0) AS expected,
           coalesce(sum(r * a * o * (n - r) / (n * n * (n - 1))), 0) AS variance,
           (observed - expected) / nullif(sqrt(variance), 0) AS z
    FROM (VALUES (1), (7), (14), (30)) AS tested(day_number) LEFT JOIN strata USING (day_number) GROUP BY day_number
)
SELECT *, {normal_p("abs(z)")} AS p_value FROM days
"""

RETENTION_WEEKLY_BY_SEGMENT = f"""
WITH {_USER_CALENDAR},
segments AS (
    SELECT user_id, min(week_start) AS cohort_week, list(DISTINCT week_start) AS own,
           unnest(['source', 'os', 'gender']) AS dimension,
           unnest([any_value(source ORDER BY time, source), any_value(os ORDER BY time, os),
                   any_value(gender ORDER BY time, gender)::VARCHAR]) AS dimension_value
    FROM feed WHERE user_id IS NOT NULL GROUP BY user_id
),
user_weeks AS (
    SELECT *, unnest(generate_series(0, ((SELECT max(week_start) FROM visits) - cohort_week) // 7))::INTEGER
              AS week_number
    FROM segments WHERE dimension_value IS NOT NULL
)
SELECT dimension, dimension_value, cohort_week, week_number, count(*) AS cohort_size,
       count(*) FILTER (list_contains(own, cohort_week + 7 * week_number)) AS retained,
       retained / cohort_size AS retention
FROM user_weeks GROUP BY dimension, dimension_value, cohort_week, week_number
"""

APP_SESSIONS_REFRESH = f"""
WITH {ACTION_CTES},
events AS (
    SELECT *, coalesce(time >= lag(time) OVER (PARTITION BY user_id ORDER BY time) + INTERVAL 30 MINUTE, true) AS opens
    FROM (SELECT user_id, time, action, false AS sent FROM feed
          UNION ALL SELECT user_id, time, NULL, true FROM messages)
    WHERE user_id IS NOT NULL
)
SELECT user_id, session_no, min(time)::DATE AS event_date, min(time) AS session_start, max(time) AS session_end,
       count(*) AS events, {VIEWS_AND_LIKES}, count(*) FILTER (sent) AS messages_sent
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY time) AS session_no FROM events)
GROUP BY user_id, session_no
"""

CTR_CHANGE_BREAKDOWN = f"""
WITH {_DAYS},
compared AS (
    SELECT day.event_date, day.views AS total, earlier.views AS total_before
    FROM days AS day JOIN days AS earlier ON earlier.event_date = day.event_date - 1
    WHERE day.views > 0 AND earlier.views > 0
),
segmented AS (
    SELECT compared.*, action, feed.event_date = compared.event_date AS today,
           unnest(['gender', 'age', 'os', 'source', 'exp_group']) AS dimension,
           unnest([gender::VARCHAR, age::VARCHAR, os, source, exp_group::VARCHAR]) AS dimension_value
    FROM compared JOIN feed ON feed.event_date BETWEEN compared.event_date - 1 AND compared.event_date
    WHERE action IN ('view', 'like')
),
counts AS (
    SELECT event_date, dimension, dimension_value, total, total_before,
           count(*) FILTER (today AND action = 'view') AS views, count(*) FILTER (today AND action = 'like') AS likes,
           count(*) FILTER (NOT today AND action = 'view') AS views_before,
           count(*) FILTER (NOT today AND action = 'like') AS likes_before
    FROM segmented GROUP BY ALL
)
SELECT * EXCLUDE (total, total_before),
       if(views * views_before > 0, (likes / views - likes_before / views_before) * views / total, 0) AS rate_effect,
       if(views * views_before > 0, (views / total - views_before / total_before) * likes_before / views_before,
          likes / total - likes_before / total_before) AS mix_effect
FROM counts
"""
