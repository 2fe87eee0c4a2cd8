-- Long date-metric-value table of the seven latest dates of both daily tables.
WITH feed_daily AS (
    SELECT CAST(timezone('UTC', "time") AS DATE) AS date,
           CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
           CAST(count(DISTINCT post_id) AS BIGINT) AS posts,
           CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
           CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
           round_even(count(*) FILTER (WHERE action = 'like') / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) * 10000, 0) / 10000 AS ctr,
           CAST(count(DISTINCT user_id) FILTER (WHERE source = 'organic') AS BIGINT) AS organic_users,
           CAST(count(DISTINCT user_id) FILTER (WHERE source = 'ads') AS BIGINT) AS ads_users
    FROM feed_actions
    WHERE CAST(timezone('UTC', "time") AS DATE) BETWEEN DATE '2026-01-02' AND DATE '2026-02-13'
    GROUP BY 1),
msg_daily AS (
    SELECT CAST(timezone('UTC', "time") AS DATE) AS date,
           CAST(count(DISTINCT user_id) AS BIGINT) AS senders,
           CAST(count(receiver_id) AS BIGINT) AS messages_sent,
           CAST(count(DISTINCT user_id) FILTER (WHERE source = 'organic') AS BIGINT) AS organic_users,
           CAST(count(DISTINCT user_id) FILTER (WHERE source = 'ads') AS BIGINT) AS ads_users
    FROM message_actions
    WHERE CAST(timezone('UTC', "time") AS DATE) BETWEEN DATE '2026-01-02' AND DATE '2026-02-13'
    GROUP BY 1),
fw AS (SELECT * FROM feed_daily ORDER BY date DESC LIMIT 7),
mw AS (SELECT * FROM msg_daily ORDER BY date DESC LIMIT 7)
SELECT date, 'dau' AS metric, CAST(dau AS DOUBLE) AS value FROM fw
UNION ALL SELECT date, 'views', CAST(views AS DOUBLE) FROM fw
UNION ALL SELECT date, 'likes', CAST(likes AS DOUBLE) FROM fw
UNION ALL SELECT date, 'ctr', ctr FROM fw
UNION ALL SELECT date, 'posts', CAST(posts AS DOUBLE) FROM fw
UNION ALL SELECT date, 'senders', CAST(senders AS DOUBLE) FROM mw
UNION ALL SELECT date, 'messages_sent', CAST(messages_sent AS DOUBLE) FROM mw
