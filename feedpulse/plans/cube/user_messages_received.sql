-- Messages received and distinct senders per receiver on 2026-02-13.
SELECT receiver_id AS user_id, DATE '2026-02-13' AS event_date,
       CAST(count(*) AS BIGINT) AS messages_received,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users_received
FROM message_actions
WHERE CAST(timezone('UTC', "time") AS DATE) = DATE '2026-02-13' AND receiver_id IS NOT NULL
GROUP BY receiver_id
