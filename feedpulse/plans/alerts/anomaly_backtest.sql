-- Every slot of the six metrics over the whole history, judged as when it was the latest.
WITH feed_slots AS (
    SELECT time_bucket(INTERVAL '15 minutes', timezone('UTC', "time")) AS ts,
           CAST(count(DISTINCT user_id) AS BIGINT) AS users,
           CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
           CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
           round_even(count(*) FILTER (WHERE action = 'like') / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) * 10000, 0) / 10000 AS ctr
    FROM feed_actions
    WHERE timezone('UTC', "time") >= TIMESTAMP '2026-01-05 00:00:00' AND timezone('UTC', "time") < TIMESTAMP '2026-02-16 00:00:00'
    GROUP BY 1),
messenger_slots AS (
    SELECT time_bucket(INTERVAL '15 minutes', timezone('UTC', "time")) AS ts,
           CAST(count(DISTINCT user_id) AS BIGINT) AS users_mes,
           CAST(count(receiver_id) AS BIGINT) AS sent_messages
    FROM message_actions
    WHERE timezone('UTC', "time") >= TIMESTAMP '2026-01-05 00:00:00' AND timezone('UTC', "time") < TIMESTAMP '2026-02-16 00:00:00'
    GROUP BY 1),
series AS (
    SELECT 'users' AS metric, ts, CAST(users AS DOUBLE) AS value FROM feed_slots
    UNION ALL SELECT 'views', ts, CAST(views AS DOUBLE) FROM feed_slots
    UNION ALL SELECT 'likes', ts, CAST(likes AS DOUBLE) FROM feed_slots
    UNION ALL SELECT 'ctr', ts, ctr FROM feed_slots
    UNION ALL SELECT 'users_mes', ts, CAST(users_mes AS DOUBLE) FROM messenger_slots
    UNION ALL SELECT 'sent_messages', ts, CAST(sent_messages AS DOUBLE) FROM messenger_slots),
raw AS (
    SELECT metric, ts, value,
           CASE WHEN count(value) OVER w = 5 THEN quantile_cont(value, 0.25) OVER w END AS q25,
           CASE WHEN count(value) OVER w = 5 THEN quantile_cont(value, 0.75) OVER w END AS q75
    FROM series
    WINDOW w AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)),
bands AS (SELECT *, q75 + 4 * (q75 - q25) AS top, q25 - 4 * (q75 - q25) AS bottom FROM raw),
judged AS (
    SELECT metric, ts, value,
           avg(top) OVER w AS top, avg(bottom) OVER w AS bottom,
           lag(value) OVER (PARTITION BY metric ORDER BY ts) AS prev,
           row_number() OVER (PARTITION BY metric ORDER BY ts DESC) AS rn
    FROM bands
    WINDOW w AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)),
flagged AS (SELECT *, coalesce(value > top OR value < bottom, false) AS is_alert FROM judged)
SELECT metric, ts, value, top, bottom, is_alert FROM flagged
