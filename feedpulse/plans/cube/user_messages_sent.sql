-- Messages sent and distinct receivers per (sender, gender, age, os) on 2026-02-13.
SELECT user_id, DATE '2026-02-13' AS event_date, gender, age, os,
       CAST(count(receiver_id) AS BIGINT) AS messages_sent,
       CAST(count(DISTINCT receiver_id) AS BIGINT) AS users_sent
FROM message_actions
WHERE CAST(timezone('UTC', "time") AS DATE) = DATE '2026-02-13'
GROUP BY user_id, gender, age, os
