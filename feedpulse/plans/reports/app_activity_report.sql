-- The app report row for 2026-02-13: users of both services and five day-over-day changes.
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
series AS (
    SELECT 'views' AS metric, date, CAST(views AS DOUBLE) AS value FROM feed_daily
    UNION ALL SELECT 'likes', date, CAST(likes AS DOUBLE) FROM feed_daily
    UNION ALL SELECT 'posts', date, CAST(posts AS DOUBLE) FROM feed_daily
    UNION ALL SELECT 'ctr', date, ctr FROM feed_daily
    UNION ALL SELECT 'messages_sent', date, CAST(messages_sent AS DOUBLE) FROM msg_daily),
changes AS (
    SELECT s.metric, s.date, s.value, p.value AS previous_value,
           round_even((s.value * 100 / NULLIF(p.value, 0) - 100) * 100, 0) / 100 AS change_pct
    FROM series s LEFT JOIN series p ON p.metric = s.metric AND p.date = s.date - INTERVAL 1 DAY),
c AS (
    SELECT max(change_pct) FILTER (WHERE metric = 'views') AS views_change,
           max(change_pct) FILTER (WHERE metric = 'likes') AS likes_change,
           max(change_pct) FILTER (WHERE metric = 'posts') AS posts_change,
           max(change_pct) FILTER (WHERE metric = 'ctr') AS ctr_change,
           max(change_pct) FILTER (WHERE metric = 'messages_sent') AS messages_change
    FROM changes WHERE date = DATE '2026-02-13'),
u AS (
    SELECT coalesce((SELECT dau FROM feed_daily WHERE date = DATE '2026-02-13'), 0) AS feed_users,
           coalesce((SELECT senders FROM msg_daily WHERE date = DATE '2026-02-13'), 0) AS messenger_users)
SELECT DATE '2026-02-13' AS report_date, CAST(feed_users AS BIGINT) AS feed_users,
       CAST(messenger_users AS BIGINT) AS messenger_users,
       views_change, likes_change, posts_change, ctr_change, messages_change,
       'App report for 2026-02-13' || chr(10) || 'Feed users: ' || format('{:,}', feed_users) || chr(10) ||
       'Messenger users: ' || format('{:,}', messenger_users) || chr(10) ||
       'Views: ' || coalesce(printf('%.2f%%', views_change), 'n/a') || chr(10) ||
       'Likes: ' || coalesce(printf('%.2f%%', likes_change), 'n/a') || chr(10) ||
       'Posts: ' || coalesce(printf('%.2f%%', posts_change), 'n/a') || chr(10) ||
       'CTR: ' || coalesce(printf('%.2f%%', ctr_change), 'n/a') || chr(10) ||
       'Messages: ' || coalesce(printf('%.2f%%', messages_change), 'n/a') AS message
FROM u, c
