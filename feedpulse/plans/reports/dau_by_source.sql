-- Daily organic and ads users of the feed and of the messenger (senders), 2026-01-02..02-13.
SELECT 'feed' AS service, CAST(timezone('UTC', "time") AS DATE) AS date,
       CAST(count(DISTINCT user_id) FILTER (WHERE source = 'organic') AS BIGINT) AS organic_users,
       CAST(count(DISTINCT user_id) FILTER (WHERE source = 'ads') AS BIGINT) AS ads_users
FROM feed_actions WHERE CAST(timezone('UTC', "time") AS DATE) BETWEEN DATE '2026-01-02' AND DATE '2026-02-13' GROUP BY 2
UNION ALL
SELECT 'messenger', CAST(timezone('UTC', "time") AS DATE),
       CAST(count(DISTINCT user_id) FILTER (WHERE source = 'organic') AS BIGINT),
       CAST(count(DISTINCT user_id) FILTER (WHERE source = 'ads') AS BIGINT)
FROM message_actions WHERE CAST(timezone('UTC', "time") AS DATE) BETWEEN DATE '2026-01-02' AND DATE '2026-02-13' GROUP BY 2
