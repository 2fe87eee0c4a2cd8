-- Feed users of 2026-01-05..2026-02-15 and those who never sent a message in it.
WITH f AS (SELECT DISTINCT user_id FROM feed_actions WHERE CAST(timezone('UTC', "time") AS DATE) BETWEEN DATE '2026-01-05' AND DATE '2026-02-15'),
m AS (SELECT DISTINCT user_id FROM message_actions WHERE CAST(timezone('UTC', "time") AS DATE) BETWEEN DATE '2026-01-05' AND DATE '2026-02-15')
SELECT CAST(count(*) AS BIGINT) AS feed_users,
       CAST(count(*) FILTER (WHERE m.user_id IS NULL) AS BIGINT) AS feed_only_users
FROM f LEFT JOIN m ON f.user_id = m.user_id
