-- Sent and received counters per user on 2026-02-13, a missing side counting 0.
WITH m AS (SELECT * FROM message_actions WHERE CAST(timezone('UTC', "time") AS DATE) = DATE '2026-02-13'),
sent AS (
    SELECT user_id, count(receiver_id) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
    FROM m GROUP BY user_id),
recv AS (
    SELECT receiver_id AS user_id, count(*) AS messages_received, count(DISTINCT user_id) AS users_received
    FROM m WHERE receiver_id IS NOT NULL GROUP BY receiver_id)
SELECT coalesce(s.user_id, r.user_id) AS user_id, DATE '2026-02-13' AS event_date,
       CAST(coalesce(s.messages_sent, 0) AS BIGINT) AS messages_sent,
       CAST(coalesce(s.users_sent, 0) AS BIGINT) AS users_sent,
       CAST(coalesce(r.messages_received, 0) AS BIGINT) AS messages_received,
       CAST(coalesce(r.users_received, 0) AS BIGINT) AS users_received
FROM sent s FULL OUTER JOIN recv r ON s.user_id = r.user_id
