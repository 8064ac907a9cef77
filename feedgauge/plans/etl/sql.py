"""DuckDB SQL reference queries for the ETL and audit jobs; see :mod:`feedgauge.plans.sql`."""

from feedgauge.plans.sql import ACTION_CTES, VIEWS_AND_LIKES, sum_columns_sql

_SLICES_OF_MERGED = f"""
SELECT event_date, dimension, dimension_value,
       {sum_columns_sql("views", "likes", "messages_received", "messages_sent", "users_received", "users_sent")}
FROM (SELECT *, unnest(['gender', 'age', 'os']) AS dimension,
             unnest([gender::VARCHAR, age::VARCHAR, os]) AS dimension_value
      FROM merged)
GROUP BY ALL
"""

_BOTH_SERVICES = f"""{ACTION_CTES},
reading AS (SELECT event_date, user_id, gender, age, os, {VIEWS_AND_LIKES} FROM feed GROUP BY ALL),
sent AS (
    SELECT event_date, user_id, gender, age, os, count(*) AS messages_sent, count(DISTINCT reciever_id) AS users_sent
    FROM messages WHERE user_id IS NOT NULL GROUP BY ALL
),
received_by_profile AS (
    SELECT event_date, reciever_id AS user_id, count(*) AS messages_received,
           count(DISTINCT messages.user_id) AS users_received
    FROM messages WHERE reciever_id IS NOT NULL GROUP BY event_date, reciever_id, gender, age, os
),
in_both AS (SELECT * FROM reading JOIN sent USING (event_date, user_id, gender, age, os) WHERE os <> '')"""

_MERGED = f"""{_BOTH_SERVICES},
received AS (
    SELECT event_date, reciever_id AS user_id, count(*) AS messages, count(DISTINCT messages.user_id) AS senders
    FROM messages GROUP BY event_date, reciever_id
),
merged AS (
    SELECT event_date, user_id, gender, age, os, views, likes, coalesce(received.messages, 0) AS messages_received,
           messages_sent, coalesce(senders, 0) AS users_received, users_sent
    FROM in_both LEFT JOIN received USING (event_date, user_id)
)"""

DAILY_SLICES_LOAD = f"""
WITH {_BOTH_SERVICES},
merged AS (
    SELECT * REPLACE (0 AS users_received, 0 AS users_sent)
    FROM in_both LEFT JOIN received_by_profile USING (event_date, user_id)
    WHERE event_date = DATE '2022-07-02'
)
{_SLICES_OF_MERGED}
"""

SINGLE_SLICE_RUN = f"""
WITH {_BOTH_SERVICES}
SELECT event_date, age, {sum_columns_sql("views", "likes", "messages_sent", "messages_received")}
FROM in_both LEFT JOIN received_by_profile USING (event_date, user_id) GROUP BY ALL
"""

DAILY_USER_MERGE = f"WITH {_MERGED} SELECT * FROM merged"

DAILY_SLICES_BACKFILL = f"WITH {_MERGED} {_SLICES_OF_MERGED}"

SLICES_TABLE_UPSERT = f"""
SELECT * FROM slice_history WHERE event_date NOT BETWEEN DATE '2022-06-26' AND DATE '2022-07-02'
UNION ALL
SELECT * FROM ({DAILY_SLICES_BACKFILL}) WHERE event_date BETWEEN DATE '2022-06-26' AND DATE '2022-07-02'
"""

FEED_ACTIONS_INGEST = f"""
WITH {ACTION_CTES}
SELECT event_date,
       CASE WHEN user_id IS NULL THEN 'no_user'
            WHEN action IS NULL OR action NOT IN ('view', 'like') THEN 'bad_action'
            WHEN gender IS NULL OR age IS NULL OR os IS NULL OR os = '' THEN 'bad_profile'
            ELSE 'accepted' END AS verdict,
       count(*) AS row_count, count(DISTINCT user_id) AS users, min(time) AS first_time, max(time) AS last_time
FROM feed GROUP BY ALL
"""

MESSAGE_ACTIONS_INGEST = f"""
WITH {ACTION_CTES}
SELECT event_date,
       CASE WHEN user_id IS NULL THEN 'no_sender'
            WHEN reciever_id IS NULL THEN 'no_receiver'
            WHEN gender IS NULL OR age IS NULL OR os IS NULL OR os = '' THEN 'bad_profile'
            ELSE 'accepted' END AS verdict,
       count(*) AS row_count, count(DISTINCT user_id) AS senders, count(DISTINCT reciever_id) AS receivers
FROM messages GROUP BY ALL
"""

_JUDGED_LINES = r"""
lines AS (
    SELECT 'feed' AS extract_kind, *, ['event_date', 'user', 'gender', 'age', 'os', 'views', 'likes'] AS names
    FROM feed_extract_lines
    UNION ALL
    SELECT 'message', *, ['event_date', 'user', 'gender', 'age', 'os',
                          'messages_received', 'messages_sent', 'users_received', 'users_sent']
    FROM message_extract_lines
),
split AS (
    SELECT *, [nullif(nullif(text, ''), '\N') FOR text IN string_split(line, chr(9))] AS fields
    FROM lines WHERE line NOT IN ('', array_to_string(names, chr(9)))
),
checked AS (
    SELECT *, list_filter(names, lambda name, place: NOT CASE name
        WHEN 'os' THEN true
        WHEN 'event_date' THEN regexp_full_match(fields[place], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND fields[place] >= '1970' AND (fields[place] IS NULL OR try_cast(fields[place] AS DATE) IS NOT NULL)
        WHEN 'user' THEN regexp_full_match(fields[place], '[0-9]{1,18}')
        ELSE regexp_full_match(fields[place], '[0-9]{1,9}') END)[1] AS invalid
    FROM split
),
judged AS MATERIALIZED (
    SELECT *, CASE WHEN len(fields) <> len(names) THEN 'field_count'
                   WHEN invalid = 'event_date' THEN 'bad_date'
                   WHEN invalid IS NOT NULL THEN 'bad_number' END AS reason
    FROM checked
),
readable AS MATERIALIZED (
    SELECT extract_kind, file_id, line_no, fields[1]::DATE AS event_date, fields[2]::BIGINT AS user_id,
           fields[3]::INTEGER AS gender, fields[4]::INTEGER AS age, fields[5] AS os, fields[6:]::BIGINT[] AS counts
    FROM judged WHERE reason IS NULL
),
feed_rows AS (
    SELECT * EXCLUDE (extract_kind, counts), counts[1] AS views, counts[2] AS likes
    FROM readable WHERE extract_kind = 'feed'
),
message_rows AS (
    SELECT * EXCLUDE (extract_kind, counts), counts[1] AS messages_received, counts[2] AS messages_sent,
           counts[3] AS users_received, counts[4] AS users_sent
    FROM readable WHERE extract_kind = 'message'
)"""

FEED_EXTRACT_READ = f"WITH {_JUDGED_LINES} SELECT * FROM feed_rows"

MESSAGE_EXTRACT_READ = f"WITH {_JUDGED_LINES} SELECT * FROM message_rows"

EXTRACT_QUARANTINE = f"""
WITH {_JUDGED_LINES}
SELECT extract_kind, file_id, line_no, reason, CASE WHEN reason <> 'field_count' THEN invalid END AS bad_field,
       len(fields)::INTEGER AS field_count, line
FROM judged WHERE reason IS NOT NULL
"""

SLICES_FROM_EXTRACTS = f"""
WITH {_JUDGED_LINES},
merged AS (
    SELECT event_date, gender, age, os, views, likes, messages_received, messages_sent,
           0 AS users_received, 0 AS users_sent
    FROM feed_rows JOIN message_rows AS m USING (event_date, user_id, gender, age, os)
    WHERE views + likes + messages_received + messages_sent + m.users_received + m.users_sent IS NOT NULL
)
{_SLICES_OF_MERGED}
"""

FEED_USER_DAILY_EXPORT = f"WITH {_BOTH_SERVICES} SELECT * FROM reading"

SLICES_TABLE_AUDIT = f"""
WITH {ACTION_CTES},
days AS (SELECT event_date FROM feed UNION SELECT event_date FROM slice_history),
versions AS (SELECT DISTINCT * FROM slice_history),
conflicts AS (SELECT event_date FROM versions GROUP BY event_date, dimension, dimension_value HAVING count(*) > 1),
dimensions AS (
    SELECT event_date, [sum(views), sum(likes), sum(messages_received), sum(messages_sent)] AS totals
    FROM slice_history WHERE dimension IN ('gender', 'age', 'os') GROUP BY event_date, dimension
),
balanced AS (SELECT event_date FROM dimensions GROUP BY event_date, totals HAVING count(*) = 3),
counts AS (
    SELECT event_date,
           (SELECT count(*) FROM feed WHERE event_date = days.event_date) AS feed_rows,
           (SELECT count(*) FROM slice_history WHERE event_date = days.event_date) AS slice_rows,
           (SELECT count(*) FROM versions WHERE event_date = days.event_date) AS distinct_rows,
           (SELECT count(*) FROM conflicts WHERE event_date = days.event_date) AS conflicting_slices
    FROM days
)
SELECT event_date, feed_rows, slice_rows, slice_rows - distinct_rows AS repeated_rows, conflicting_slices,
       CASE WHEN slice_rows = 0 THEN 'missing'
            WHEN conflicting_slices > 0 THEN 'conflict'
            WHEN slice_rows > distinct_rows THEN 'loaded_twice'
            WHEN event_date NOT IN (FROM balanced) THEN 'incomplete'
            ELSE 'ok' END AS status
FROM counts
"""

USER_STATE_UPSERT = f"""
WITH {ACTION_CTES},
activity AS (
    SELECT user_id, min(time) AS first_time, max(time) AS last_time, count(DISTINCT event_date) AS active_days,
           {VIEWS_AND_LIKES}
    FROM feed GROUP BY user_id
),
latest AS (
    SELECT user_id, gender, age, os, source, exp_group FROM feed
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id ORDER BY time DESC, loaded_at DESC, gender DESC NULLS LAST, age DESC NULLS LAST,
                                      os DESC NULLS LAST, source DESC NULLS LAST, exp_group DESC NULLS LAST)
)
SELECT * FROM activity JOIN latest USING (user_id)
"""

LATE_ROWS_RESTATEMENT = f"""
WITH {ACTION_CTES},
judged AS (
    SELECT *, loaded_at >= event_date + INTERVAL 47 HOUR AS late,
           bool_and(late) OVER (PARTITION BY service, event_date, user_id) AS only_late
    FROM (SELECT 'feed' AS service, event_date, user_id, loaded_at FROM feed
          UNION ALL SELECT 'messenger', event_date, user_id, loaded_at FROM messages)
)
SELECT service, event_date, count(*) AS row_count, count(*) FILTER (late) AS late_rows,
       late_rows / row_count AS late_share, count(DISTINCT user_id) FILTER (late) AS users_changed,
       count(DISTINCT user_id) FILTER (only_late) AS users_missed, max(loaded_at) AS last_loaded_at,
       late_rows > 0 AS needs_reload
FROM judged GROUP BY service, event_date
"""

LIKES_WITHOUT_VIEW = f"""
WITH {ACTION_CTES},
judged AS (
    SELECT event_date, user_id, NOT EXISTS (
        FROM feed AS seen
        WHERE seen.action = 'view' AND seen.user_id = liked.user_id AND seen.post_id = liked.post_id
              AND seen.time <= liked.time) AS unmatched
    FROM feed AS liked WHERE action = 'like' AND user_id IS NOT NULL AND post_id IS NOT NULL
)
SELECT event_date, count(*) AS likes, count(*) FILTER (unmatched) AS unmatched_likes,
       unmatched_likes / likes AS unmatched_share, count(DISTINCT user_id) FILTER (unmatched) AS unmatched_users
FROM judged GROUP BY event_date
"""

MESSAGE_USER_DAILY = f"""
WITH {_BOTH_SERVICES}
SELECT event_date AS run_day, event_date, user_id, gender, age, os,
       coalesce(messages_received, 0) AS messages_received, messages_sent,
       coalesce(users_received, 0) AS users_received, users_sent
FROM sent LEFT JOIN received_by_profile USING (event_date, user_id)
UNION ALL
SELECT event_date, DATE '1970-01-01', user_id, 0, 0, '', messages_received, 0, users_received, 0
FROM received_by_profile ANTI JOIN sent USING (event_date, user_id)
"""

_MESSAGE_ENDS = """ends AS (
    SELECT event_date, 'sent' AS direction, user_id, reciever_id AS contact FROM messages
    UNION ALL SELECT event_date, 'received', reciever_id, user_id FROM messages
)"""

USER_DAILY_ACTIVITY = f"""
WITH {ACTION_CTES}, {_MESSAGE_ENDS}
SELECT event_date, user_id, bool_or(direction IS NULL) AS in_feed, {VIEWS_AND_LIKES},
       count(*) FILTER (direction = 'sent') AS messages_sent,
       count(DISTINCT contact) FILTER (direction = 'sent') AS users_sent,
       count(*) FILTER (direction = 'received') AS messages_received,
       count(DISTINCT contact) FILTER (direction = 'received') AS users_received
FROM (SELECT event_date, user_id, action FROM feed UNION ALL BY NAME SELECT * FROM ends)
WHERE user_id IS NOT NULL GROUP BY event_date, user_id
"""

MESSAGE_CONTACTS_EXACT = f"""
WITH {ACTION_CTES}, {_MESSAGE_ENDS}
SELECT event_date, direction, user_id, count(*) AS messages, count(DISTINCT contact) AS contacts
FROM ends WHERE user_id IS NOT NULL GROUP BY ALL
"""
