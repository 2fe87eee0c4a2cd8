-- The age slice of the 2026-02-13 cube.
WITH f AS (SELECT * FROM feed_actions WHERE CAST(timezone('UTC', "time") AS DATE) = DATE '2026-02-13'),
m AS (SELECT * FROM message_actions WHERE CAST(timezone('UTC', "time") AS DATE) = DATE '2026-02-13'),
feed_u AS (
    SELECT user_id, count(*) FILTER (WHERE action = 'view') AS views,
           count(*) FILTER (WHERE action = 'like') AS likes
    FROM f GROUP BY user_id),
sent AS (
    SELECT user_id, count(receiver_id) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
    FROM m GROUP BY user_id),
recv AS (
    SELECT receiver_id AS user_id, count(*) AS messages_received, count(DISTINCT user_id) AS users_received
    FROM m WHERE receiver_id IS NOT NULL GROUP BY receiver_id),
own AS (
    SELECT user_id, "time", gender, age, os FROM f
    UNION ALL
    SELECT user_id, "time", gender, age, os FROM m),
profile AS (
    SELECT user_id, gender, age, os FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "time" DESC,
               gender ASC NULLS FIRST, age ASC NULLS FIRST, os ASC NULLS FIRST) AS rn
        FROM own) WHERE rn = 1),
ids AS (SELECT user_id FROM feed_u UNION SELECT user_id FROM sent UNION SELECT user_id FROM recv),
per_user AS (
    SELECT i.user_id, DATE '2026-02-13' AS event_date, p.gender, p.age, p.os,
           CAST(coalesce(fu.views, 0) AS BIGINT) AS views,
           CAST(coalesce(fu.likes, 0) AS BIGINT) AS likes,
           CAST(coalesce(r.messages_received, 0) AS BIGINT) AS messages_received,
           CAST(coalesce(s.messages_sent, 0) AS BIGINT) AS messages_sent,
           CAST(coalesce(r.users_received, 0) AS BIGINT) AS users_received,
           CAST(coalesce(s.users_sent, 0) AS BIGINT) AS users_sent
    FROM ids i
    LEFT JOIN feed_u fu ON fu.user_id = i.user_id
    LEFT JOIN sent s ON s.user_id = i.user_id
    LEFT JOIN recv r ON r.user_id = i.user_id
    LEFT JOIN profile p ON p.user_id = i.user_id)
SELECT event_date, 'age' AS dimension, coalesce(CAST(age AS VARCHAR), 'unknown') AS dimension_value,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_received) AS BIGINT) AS messages_received,
       CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received,
       CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM per_user GROUP BY event_date, 3
