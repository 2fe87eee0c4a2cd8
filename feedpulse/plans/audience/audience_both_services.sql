-- Per day with feed rows, users active in both services.
WITH rows AS (
    SELECT CAST(timezone('UTC', "time") AS DATE) AS date, user_id, 'feed' AS service FROM feed_actions
    WHERE CAST(timezone('UTC', "time") AS DATE) BETWEEN DATE '2026-01-05' AND DATE '2026-02-15'
    UNION ALL
    SELECT CAST(timezone('UTC', "time") AS DATE), user_id, 'messenger' FROM message_actions
    WHERE CAST(timezone('UTC', "time") AS DATE) BETWEEN DATE '2026-01-05' AND DATE '2026-02-15'),
flags AS (
    SELECT date, user_id, bool_or(service = 'feed') AS in_feed, bool_or(service = 'messenger') AS in_messenger
    FROM rows GROUP BY date, user_id),
overlap AS (
    SELECT date,
           CAST(count(*) FILTER (WHERE in_feed) AS BIGINT) AS feed_users,
           CAST(count(*) FILTER (WHERE in_messenger) AS BIGINT) AS messenger_users,
           CAST(count(*) FILTER (WHERE in_feed AND in_messenger) AS BIGINT) AS both_users,
           CAST(count(*) FILTER (WHERE in_feed AND NOT in_messenger) AS BIGINT) AS feed_only_users
    FROM flags GROUP BY date)
SELECT date, both_users AS users FROM overlap WHERE feed_users > 0
