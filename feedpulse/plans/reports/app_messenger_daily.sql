-- The app report's daily messenger table, 2026-01-02..2026-02-13.
WITH msg_daily AS (
    SELECT CAST(timezone('UTC', "time") AS DATE) AS date,
           CAST(count(DISTINCT user_id) AS BIGINT) AS senders,
           CAST(count(receiver_id) AS BIGINT) AS messages_sent,
           CAST(count(DISTINCT user_id) FILTER (WHERE source = 'organic') AS BIGINT) AS organic_users,
           CAST(count(DISTINCT user_id) FILTER (WHERE source = 'ads') AS BIGINT) AS ads_users
    FROM message_actions
    WHERE CAST(timezone('UTC', "time") AS DATE) BETWEEN DATE '2026-01-02' AND DATE '2026-02-13'
    GROUP BY 1)
SELECT * FROM msg_daily
