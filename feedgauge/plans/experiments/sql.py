"""DuckDB reference queries for the experiment jobs; see :mod:`feedgauge.plans.sql`.

Jobs that draw random numbers or fit a model have no reference query.
"""

from feedgauge.plans.sql import (
    ACTION_CTES,
    VIEWS_AND_LIKES,
    chi_square_p,
    normal_p,
    student_p,
    sum_columns_sql,
)

_AA_WEEK = "event_date BETWEEN DATE '2022-06-06' AND DATE '2022-06-12'"
_AB_WEEK = "event_date BETWEEN DATE '2022-06-13' AND DATE '2022-06-19'"
_COUNTS = f"{VIEWS_AND_LIKES}, likes / nullif(views, 0) AS ctr"
_ARM = "CASE exp_group WHEN 1 THEN 'control' WHEN 2 THEN 'test' END AS arm"

_AB_USERS = f"""{ACTION_CTES},
assigned AS (FROM feed WHERE user_id IS NOT NULL AND exp_group IS NOT NULL),
segmented AS (
    FROM (SELECT *, unnest(['gender', 'age', 'os', 'source']) AS dimension,
                 unnest([gender::VARCHAR, age::VARCHAR, os, source]) AS dimension_value FROM assigned)
    WHERE dimension_value IS NOT NULL
),
everyone AS (SELECT exp_group, user_id, {_COUNTS} FROM assigned WHERE {_AB_WEEK} GROUP BY exp_group, user_id),
members AS (SELECT *, {_ARM} FROM everyone WHERE exp_group IN (1, 2)),
rates AS (SELECT exp_group, sum(likes) / nullif(sum(views), 0) AS rate FROM members GROUP BY exp_group),
smoothed AS (
    SELECT *, (likes + alpha * global_ctr) / (views + alpha) AS smoothed_ctr
    FROM (SELECT *, (SELECT rate FROM rates WHERE exp_group = 1) AS global_ctr,
                 CASE exp_group WHEN 1 THEN 100 ELSE 5 END AS alpha FROM members)
)"""

EXPERIMENT_USERS = f"""{ACTION_CTES},
arms AS (
    SELECT *, unnest(['control', 'test']) AS arm, unnest([control_group, test_group]) AS exp_group FROM experiments
),
exposed AS (
    FROM feed JOIN arms USING (exp_group) WHERE user_id IS NOT NULL AND event_date BETWEEN start_date AND end_date
),
members AS (SELECT experiment_id, arm, user_id, {_COUNTS} FROM exposed GROUP BY experiment_id, arm, user_id)"""

# The five primes of the XXH64 specification.
_P1, _P2, _P3, _P4, _P5 = (
    f"{prime}::UHUGEINT"
    for prime in (
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    )
)
_WORD = f"{2**64}::UHUGEINT"


def _hash_buckets_cte(keys: str) -> str:
    """Build the ``buckets`` CTE from ``members``, implementing XXH64 for a single 64-bit word in SQL."""
    return f"""mixed AS (
    SELECT user_id, (user_id + {2**64})::UHUGEINT % {_WORD} * {_P2} % {_WORD} AS lane,
           xor(((lane << 31) | (lane >> 33)) % {_WORD} * {_P1} % {_WORD}, {_P5} + 8) AS state,
           (((state << 27) | (state >> 37)) % {_WORD} * {_P1} + {_P4}) % {_WORD} AS h0
    FROM (SELECT DISTINCT user_id FROM members)
),
hashed AS (
    SELECT user_id, xor(h0, h0 >> 33) * {_P2} % {_WORD} AS h1, xor(h1, h1 >> 29) * {_P3} % {_WORD} AS h2,
           (xor(h2, h2 >> 32) % 50)::INTEGER AS bucket
    FROM mixed
),
buckets AS (
    SELECT {keys}, bucket, count(*) AS users, {sum_columns_sql("likes", "views")},
           sum(likes) / nullif(sum(views), 0) AS bucket_ctr,
           (list(ctr ORDER BY ctr) FILTER (ctr IS NOT NULL))[9 * count(ctr) // 10 + 1] AS ctr9
    FROM members JOIN hashed USING (user_id) GROUP BY {keys}, bucket
)"""


def _welch_cte(*keys: str) -> str:
    """Build the ``welch`` CTE from ``samples(arm, value)``, grouped by ``keys``."""
    moments = ", ".join(
        f"""count(value) FILTER (arm = '{arm}') AS n{suffix}, avg(value) FILTER (arm = '{arm}') AS mean{suffix},
           var_samp(value) FILTER (arm = '{arm}') * (count(DISTINCT value) FILTER (arm = '{arm}') > 1)::INTEGER
           / n{suffix} AS error{suffix}"""
        for suffix, arm in ((1, "control"), (2, "test"))
    )
    return f"""welch AS (
    SELECT *, {student_p("t_stat", "df")} AS p_value
    FROM (SELECT *, (mean1 - mean2) / nullif(sqrt(error1 + error2), 0) AS t_stat,
                 (error1 + error2) ^ 2 / nullif(error1 ^ 2 / (n1 - 1) + error2 ^ 2 / (n2 - 1), 0) AS df
          FROM (SELECT {", ".join([*keys, moments])} FROM samples GROUP BY ({", ".join(keys)})))
)"""


def _mann_whitney_cte(*keys: str) -> str:
    """Build the ``mann_whitney`` CTE from mid-rank sums of ``samples(arm, value)``, grouped by ``keys``."""
    key_prefix = "".join(f"{key}, " for key in keys)
    partition_keys = ", ".join(keys) or "true"
    return f"""ranked AS (
    SELECT *, count(*) OVER (PARTITION BY {key_prefix} value) AS equal,
           rank() OVER (PARTITION BY {partition_keys} ORDER BY value NULLS LAST) + (equal - 1) / 2 AS mid_rank
    FROM samples
),
rank_sums AS (
    SELECT {key_prefix} count(value) FILTER (arm = 'control') AS n1, count(value) FILTER (arm = 'test') AS n2,
           count(value) AS n, count(DISTINCT value) AS levels,
           sum(equal * equal - 1) FILTER (value IS NOT NULL) AS ties,
           sum(mid_rank) FILTER (arm = 'control' AND value IS NOT NULL) AS rank_sum
    FROM ranked GROUP BY ({", ".join(keys)})
),
mann_whitney AS (
    SELECT *, CASE WHEN z <= 0 THEN 1 ELSE {normal_p("z")} END AS p_value
    FROM (SELECT *, CASE WHEN n2 > 0 THEN rank_sum - n1 * (n1 + 1) / 2 END AS u_stat,
                 CASE WHEN levels > 1 THEN (abs(u_stat - n1 * n2 / 2) - 0.5)
                      / sqrt(n1 * n2 / 12 * (n + 1 - ties / (n * (n - 1)))) END AS z
          FROM rank_sums)
)"""


USER_CTR = f"WITH {_AB_USERS} SELECT exp_group, user_id, likes, views, ctr FROM members"

GROUP_CTR_SUMMARY = f"""
WITH {_AB_USERS}
SELECT exp_group, count(*) AS users, count(*) - count(ctr) AS users_without_views, {sum_columns_sql("likes", "views")},
       sum(likes) / nullif(sum(views), 0) AS global_ctr, avg(ctr) AS mean_ctr, var_samp(ctr) AS var_ctr
FROM everyone GROUP BY exp_group
"""

CTR_HISTOGRAM = f"""
WITH {_AB_USERS},
shape AS (
    SELECT exp_group, ctr, count(*) OVER () AS n, min(ctr) OVER () AS low, max(ctr) OVER () - low AS extent,
           quantile_cont(ctr, 0.75) OVER () - quantile_cont(ctr, 0.25) OVER () AS iqr
    FROM members WHERE views > 0
),
binned AS (
    SELECT *, ceil(greatest(log2(n) + 1, extent * cbrt(n) / nullif(2 * iqr, 0))) AS bins, extent / bins AS width,
           CASE WHEN extent = 0 THEN 0 ELSE least(floor((ctr - low) / width), bins - 1)::INTEGER END AS bin
    FROM shape
)
SELECT exp_group, bin, low + bin * width AS bin_low, low + (bin + 1) * width AS bin_high, count(*) AS users
FROM binned GROUP BY ALL
"""

CTR_QUANTILES_EXACT = f"""
WITH {_AB_USERS}
SELECT exp_group, percentile, len(sorted) AS users, sorted[percentile * len(sorted) // 100 + 1] AS ctr
FROM (SELECT exp_group, list(ctr ORDER BY ctr) AS sorted, unnest([10, 25, 50, 75, 90, 99]) AS percentile
      FROM everyone WHERE views > 0 GROUP BY exp_group)
"""

HASH_BUCKET_STATS = (
    f"WITH {_AB_USERS}, {_hash_buckets_cte('exp_group')} SELECT * FROM buckets"
)

INFLUENTIAL_ACCOUNTS = f"""
WITH {_AB_USERS},
influence AS (
    SELECT *, views / sum(views) OVER whole AS view_share, sum(likes) OVER whole / sum(views) OVER whole AS global_ctr,
           sum(likes) OVER rest / nullif(sum(views) OVER rest, 0) AS ctr_without, global_ctr - ctr_without AS shift
    FROM everyone
    WINDOW whole AS (PARTITION BY exp_group),
           rest AS (PARTITION BY exp_group ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT exp_group, (row_number() OVER (PARTITION BY exp_group ORDER BY abs(shift) DESC, user_id))::INTEGER AS place,
       user_id, ctr, view_share, global_ctr, ctr_without, shift
FROM influence WHERE shift IS NOT NULL QUALIFY place <= 3
"""

CTR_WELCH_TEST = f"""
WITH {_AB_USERS}, samples AS (SELECT arm, ctr AS value FROM members), {_welch_cte()}
SELECT n1, n2, (SELECT count(*) FROM members WHERE views = 0) AS n_excluded, mean1, mean2, t_stat, df, p_value
FROM welch
"""

CTR_MANN_WHITNEY = f"""
WITH {_AB_USERS}, samples AS (SELECT arm, ctr AS value FROM members), {_mann_whitney_cte()}
SELECT n1, n2, u_stat, z, p_value FROM mann_whitney
"""

SMOOTHED_USER_CTR = f"""
WITH {_AB_USERS} SELECT exp_group, user_id, likes, views, ctr, global_ctr, alpha, smoothed_ctr FROM smoothed
"""

SMOOTHED_CTR_WELCH_TEST = f"""
WITH {_AB_USERS},
variants(prior, alpha) AS (VALUES ('control', 5), ('control', 100), ('own', 5), ('own', 100)),
priors AS (
    SELECT *, unnest([1, 2]) AS exp_group, unnest([1, CASE prior WHEN 'own' THEN 2 ELSE 1 END]) AS prior_group
    FROM variants
),
samples AS (
    SELECT prior, alpha, arm, (likes + alpha * rate) / (views + alpha) AS value
    FROM priors LEFT JOIN members USING (exp_group) LEFT JOIN rates ON rates.exp_group = prior_group
),
{_welch_cte("prior", "alpha")}
SELECT prior, alpha, n1, n2, mean1, mean2, t_stat, df, p_value FROM welch
"""

AB_TEST_RUN = f"""
WITH {_AB_USERS}, {_hash_buckets_cte("arm")},
samples AS (
    SELECT arm, unnest(['ctr', 'smoothed']) AS metric, unnest([ctr, smoothed_ctr]) AS value FROM smoothed
    UNION ALL SELECT arm, unnest(['bucket_ctr', 'ctr9']), unnest([bucket_ctr, ctr9]) FROM buckets
    UNION ALL SELECT NULL, unnest(['ctr', 'smoothed', 'bucket_ctr', 'ctr9']), NULL
),
{_welch_cte("metric")}, {_mann_whitney_cte("metric")}
SELECT metric, 'welch' AS test, n1, n2, t_stat AS statistic, p_value FROM welch WHERE metric <> 'ctr9'
UNION ALL SELECT metric, 'mann_whitney', n1, n2, u_stat, p_value FROM mann_whitney WHERE metric <> 'smoothed'
"""

EXPERIMENT_SEGMENT_EFFECTS = f"""
WITH {_AB_USERS},
samples AS (
    SELECT dimension, dimension_value, {_ARM}, {_COUNTS}, ctr AS value
    FROM segmented WHERE {_AB_WEEK} GROUP BY dimension, dimension_value, exp_group, user_id
),
{_welch_cte("dimension", "dimension_value")},
scaled AS (SELECT *, p_value / cume_dist() OVER (ORDER BY p_value) AS bound FROM welch WHERE t_stat IS NOT NULL)
SELECT dimension, dimension_value, n1, n2, mean1, mean2, t_stat, p_value,
       least(min(bound) OVER (ORDER BY p_value DESC), 1) AS p_adjusted
FROM scaled
"""

PRE_PERIOD_ADJUSTED_TEST = f"""
WITH {_AB_USERS},
history AS (SELECT user_id, {_COUNTS} FROM feed WHERE {_AA_WEEK} GROUP BY user_id),
entries AS (
    SELECT arm, members.ctr AS y, history.ctr AS x
    FROM members LEFT JOIN history USING (user_id) WHERE members.views > 0
),
fit AS (
    SELECT count(x) AS n, avg(x) AS centre, CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) ELSE 0 END AS theta
    FROM entries
),
samples AS (SELECT arm, y - coalesce((SELECT theta * (x - centre) FROM fit), 0) AS value FROM entries),
{_welch_cte()}
SELECT n1, n2, (SELECT n FROM fit) AS n_with_history, (SELECT theta FROM fit) AS theta, mean1, mean2, t_stat, p_value
FROM welch
"""

GROUP_ASSIGNMENTS = f"""
WITH {_AB_USERS}
SELECT user_id, exp_group, min(time) AS first_time, count(*) AS row_count FROM assigned WHERE {_AB_WEEK} GROUP BY ALL
"""

EXPERIMENT_SPLIT_CHECK = f"""
WITH {ACTION_CTES},
seen AS (
    SELECT CASE WHEN {_AA_WEEK} THEN 'aa' WHEN {_AB_WEEK} THEN 'ab' END AS period, exp_group, user_id
    FROM feed WHERE user_id IS NOT NULL
),
sizes AS (
    SELECT period, exp_group, count(DISTINCT user_id) AS users, avg(users) OVER (PARTITION BY period) AS even
    FROM seen WHERE exp_group IS NOT NULL GROUP BY period, exp_group
),
periods AS (SELECT period, count(DISTINCT user_id) AS period_users FROM seen GROUP BY period),
tests AS (SELECT period, sum((users - even) ^ 2 / even) AS chi_square, count(*) - 1 AS df FROM sizes GROUP BY period)
SELECT period, exp_group, users, period_users, chi_square, {chi_square_p("chi_square", "df")} AS p_value
FROM sizes JOIN periods USING (period) JOIN tests USING (period)
"""

SPLIT_CONFLICTS = f"""
WITH {_AB_USERS}
SELECT user_id, count(DISTINCT exp_group)::INTEGER AS group_count,
       array_to_string(list_sort(list(DISTINCT exp_group)), ',') AS group_list, first_group,
       min(time) FILTER (exp_group <> first_group) AS conflict_time,
       count(*) FILTER (exp_group <> first_group) AS rows_elsewhere
FROM (SELECT *, first(exp_group) OVER (PARTITION BY user_id ORDER BY time, exp_group) AS first_group FROM assigned)
GROUP BY user_id, first_group HAVING group_count > 1
"""

SPLIT_BALANCE_TEST = f"""
WITH {_AB_USERS},
cells AS (
    SELECT week_start, dimension, dimension_value, exp_group, count(DISTINCT user_id) AS users
    FROM segmented GROUP BY ALL
),
by_group AS (SELECT week_start, dimension, exp_group, sum(users) AS in_group FROM cells GROUP BY ALL),
by_value AS (SELECT week_start, dimension, dimension_value, sum(users) AS with_value FROM cells GROUP BY ALL),
grid AS (
    SELECT *, (sum(users) OVER (PARTITION BY week_start, dimension))::BIGINT AS total,
           in_group * with_value / total AS expected
    FROM by_group JOIN by_value USING (week_start, dimension)
    LEFT JOIN cells USING (week_start, dimension, dimension_value, exp_group)
),
tests AS (
    SELECT week_start, dimension, total, sum((coalesce(users, 0) - expected) ^ 2 / expected) AS chi_square,
           (count(DISTINCT exp_group) - 1) * (count(DISTINCT dimension_value) - 1) AS df
    FROM grid GROUP BY ALL
)
SELECT *, {chi_square_p("chi_square", "df")} AS p_value FROM tests
"""

AA_ALL_GROUP_PAIRS = f"""
WITH {_AB_USERS},
weekly AS (
    SELECT week_start, exp_group, {_COUNTS} FROM assigned GROUP BY week_start, exp_group, user_id HAVING views > 0
),
present AS (SELECT DISTINCT week_start, exp_group FROM weekly),
samples AS (
    SELECT week_start, least(weekly.exp_group, present.exp_group) AS group_a,
           greatest(weekly.exp_group, present.exp_group) AS group_b,
           CASE weekly.exp_group WHEN group_a THEN 'control' ELSE 'test' END AS arm, ctr AS value
    FROM weekly JOIN present USING (week_start) WHERE weekly.exp_group <> present.exp_group
),
{_welch_cte("week_start", "group_a", "group_b")},
gaps AS (
    SELECT welch.*, abs(count(*) FILTER (arm = 'control') OVER below / n1
                        - count(*) FILTER (arm = 'test') OVER below / n2) AS gap
    FROM samples JOIN welch USING (week_start, group_a, group_b)
    WINDOW below AS (PARTITION BY week_start, group_a, group_b ORDER BY value)
)
SELECT week_start, group_a, group_b, n1 AS n_a, n2 AS n_b, mean1 AS mean_a, mean2 AS mean_b, t_stat, p_value,
       max(gap) AS ks_distance
FROM gaps GROUP BY ALL
"""

EXPERIMENT_SCORECARD = f"""
WITH {EXPERIMENT_USERS},
samples AS (SELECT experiment_id, arm, ctr AS value FROM experiments LEFT JOIN members USING (experiment_id)),
{_welch_cte("experiment_id")}, {_mann_whitney_cte("experiment_id")}
SELECT experiment_id, welch.n1 AS n_control, welch.n2 AS n_test, mean1 AS mean_control, mean2 AS mean_test, t_stat,
       welch.p_value AS t_p_value, u_stat, mann_whitney.p_value AS u_p_value
FROM welch JOIN mann_whitney USING (experiment_id)
"""

# 1.96 and 0.84 are the normal quantiles for a two-sided significance level of 5% and a power of 80%.
EXPERIMENT_SENSITIVITY = f"""
WITH {EXPERIMENT_USERS},
samples AS (SELECT experiment_id, arm, ctr AS value FROM experiments LEFT JOIN members USING (experiment_id)),
{_welch_cte("experiment_id")}
SELECT experiment_id, n1 AS n_control, n2 AS n_test, mean1 AS mean_control,
       (1.959963984540054 + 0.8416212335729143) * sqrt(error1 + error2) AS detectable_change,
       detectable_change / nullif(mean1, 0) AS detectable_share
FROM welch
"""

EXPERIMENT_DAILY_CUMULATIVE = f"""
WITH {EXPERIMENT_USERS},
samples AS (
    SELECT experiment_id, days.event_date, arm, {_COUNTS}, ctr AS value
    FROM (SELECT DISTINCT experiment_id, event_date FROM exposed) AS days JOIN exposed USING (experiment_id)
    WHERE exposed.event_date <= days.event_date GROUP BY experiment_id, days.event_date, arm, user_id
),
{_welch_cte("experiment_id", "event_date")}
SELECT experiment_id, event_date, n1 AS n_control, n2 AS n_test, mean1 AS mean_control, mean2 AS mean_test,
       t_stat, p_value
FROM welch
"""

EXPERIMENT_BUCKET_TESTS = f"""
WITH {EXPERIMENT_USERS}, {_hash_buckets_cte("experiment_id, arm")},
samples AS (
    SELECT experiment_id, arm, unnest(['bucket_ctr', 'ctr9']) AS metric, unnest([bucket_ctr, ctr9]) AS value
    FROM experiments LEFT JOIN buckets USING (experiment_id)
),
{_welch_cte("experiment_id", "metric")}, {_mann_whitney_cte("experiment_id", "metric")}
SELECT experiment_id, welch.n1 AS buckets_control, welch.n2 AS buckets_test, welch.p_value AS welch_p,
       rates.p_value AS rank_p, tails.p_value AS rank_ctr9_p
FROM welch JOIN mann_whitney AS rates USING (experiment_id) JOIN mann_whitney AS tails USING (experiment_id)
WHERE welch.metric = 'bucket_ctr' AND rates.metric = 'bucket_ctr' AND tails.metric = 'ctr9'
"""

GLOBAL_CTR_RATIO_TEST = f"""
WITH {EXPERIMENT_USERS},
ratios AS (
    SELECT experiment_id, arm, rate, count(*) AS n,
           n / nullif(n - 1, 0) * sum((likes * all_views - all_likes * views) ^ 2)
           / nullif(all_views ^ 4, 0) AS variance
    FROM (SELECT *, sum(likes) OVER same AS all_likes, sum(views) OVER same AS all_views,
                 all_likes / nullif(all_views, 0) AS rate
          FROM members WINDOW same AS (PARTITION BY experiment_id, arm))
    GROUP BY experiment_id, arm, rate, all_views
),
tests AS (
    SELECT experiment_id, coalesce(c.n, 0) AS n_control, coalesce(t.n, 0) AS n_test, c.rate AS ctr_control,
           t.rate AS ctr_test, sqrt(c.variance + t.variance) AS std_error, (c.rate - t.rate) / nullif(std_error, 0) AS z
    FROM experiments
    LEFT JOIN (FROM ratios WHERE arm = 'control') AS c USING (experiment_id)
    LEFT JOIN (FROM ratios WHERE arm = 'test') AS t USING (experiment_id)
)
SELECT *, {normal_p("abs(z)")} AS p_value FROM tests
"""

EXPERIMENT_MESSENGER_GUARDRAIL = f"""
WITH {EXPERIMENT_USERS},
samples AS (
    SELECT experiment_id, arm, (
        SELECT count(*) FROM messages
        WHERE messages.user_id = members.user_id AND event_date BETWEEN start_date AND end_date) AS value
    FROM experiments LEFT JOIN members USING (experiment_id)
),
{_welch_cte("experiment_id")}
SELECT experiment_id, n1 AS n_control, n2 AS n_test,
       count(*) FILTER (arm = 'control' AND value > 0) AS senders_control,
       count(*) FILTER (arm = 'test' AND value > 0) AS senders_test,
       mean1 AS mean_control, mean2 AS mean_test, t_stat, p_value
FROM welch JOIN samples USING (experiment_id) GROUP BY ALL
"""

MESSENGER_CIRCLES = """
WITH RECURSIVE
wrote AS (SELECT DISTINCT user_id AS a, reciever_id AS b FROM message_actions WHERE user_id <> reciever_id),
linked AS (SELECT a, b FROM wrote INTERSECT SELECT b, a FROM wrote),
people AS (SELECT a AS user_id FROM wrote UNION SELECT b FROM wrote),
reached(user_id, origin) AS (
    SELECT user_id, user_id FROM people WHERE user_id NOT IN (SELECT a FROM linked WHERE b < a)
    UNION SELECT b, origin FROM reached JOIN linked ON a = user_id WHERE origin < b
),
circles AS (SELECT user_id, min(origin) AS circle_id FROM reached GROUP BY user_id)
SELECT *, count(*) OVER (PARTITION BY circle_id) AS circle_size,
       (SELECT count(*) FROM linked WHERE a = user_id) AS links
FROM circles
"""

CTR_WITHOUT_INFLUENTIAL_ACCOUNTS = f"""
WITH {EXPERIMENT_USERS},
ranked AS (
    SELECT *, CASE WHEN pull IS NOT NULL THEN
                  row_number() OVER (PARTITION BY experiment_id, arm ORDER BY pull DESC NULLS LAST, user_id)
              END AS place
    FROM (SELECT *, abs(likes * sum(views) OVER one_arm - views * sum(likes) OVER one_arm)
                    / nullif(sum(views) OVER one_arm - views, 0) AS pull
          FROM members WINDOW one_arm AS (PARTITION BY experiment_id, arm))
)
SELECT *, likes / nullif(views, 0) AS global_ctr
FROM (SELECT experiment_id, arm, removed, max(user_id) FILTER (place = removed) AS user_id,
             sum(if(place <= removed, 0, likes))::BIGINT AS likes, sum(if(place <= removed, 0, views))::BIGINT AS views
      FROM (SELECT *, unnest([0, 1, 2, 3]) AS removed FROM ranked) GROUP BY ALL)
WHERE removed = 0 OR user_id IS NOT NULL
"""
