-- The 2026-02-13 cube as it was counted historically (double counting, dropped users).
WITH f AS (SELECT * FROM feed_actions WHERE CAST(timezone('UTC', "time") AS DATE) = DATE '2026-02-13'),
m AS (SELECT * FROM message_actions WHERE CAST(timezone('UTC', "time") AS DATE) = DATE '2026-02-13'),
viewed AS (
    SELECT user_id, gender, age, os, count(*) FILTER (WHERE action = 'view') AS views,
           count(*) FILTER (WHERE action = 'like') AS likes
    FROM f GROUP BY user_id, gender, age, os),
sent AS (
    SELECT user_id, gender, age, os, count(receiver_id) AS messages_sent,
           count(DISTINCT receiver_id) AS users_sent
    FROM m GROUP BY user_id, gender, age, os),
recv AS (
    SELECT receiver_id, gender, age, os, count(*) AS messages_received,
           count(DISTINCT user_id) AS users_received
    FROM m WHERE receiver_id IS NOT NULL GROUP BY receiver_id, gender, age, os),
matched AS (
    SELECT s.user_id, s.gender, s.age, s.os, s.messages_sent, s.users_sent,
           coalesce(r.messages_received, 0) AS messages_received,
           coalesce(r.users_received, 0) AS users_received
    FROM sent s LEFT JOIN recv r ON s.user_id = r.receiver_id),
per_user AS (
    SELECT DATE '2026-02-13' AS event_date, v.gender, v.age, v.os, v.views, v.likes,
           mt.messages_received, mt.messages_sent, mt.users_received, mt.users_sent
    FROM matched mt JOIN viewed v
      ON v.user_id = mt.user_id AND v.gender = mt.gender AND v.age = mt.age AND v.os = mt.os)
SELECT event_date, 'gender' AS dimension, coalesce(CAST(gender AS VARCHAR), 'unknown') AS dimension_value,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_received) AS BIGINT) AS messages_received,
       CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received,
       CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM per_user GROUP BY event_date, 3
UNION ALL
SELECT event_date, 'age' AS dimension, coalesce(CAST(age AS VARCHAR), 'unknown') AS dimension_value,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_received) AS BIGINT) AS messages_received,
       CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received,
       CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM per_user GROUP BY event_date, 3
UNION ALL
SELECT event_date, 'os' AS dimension, coalesce(CAST(os AS VARCHAR), 'unknown') AS dimension_value,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_received) AS BIGINT) AS messages_received,
       CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received,
       CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM per_user GROUP BY event_date, 3
