-- Messenger slots from 2026-02-09 00:00 to the open slot at 2026-02-10 14:30.
WITH messenger_slots AS (
    SELECT time_bucket(INTERVAL '15 minutes', timezone('UTC', "time")) AS ts,
           CAST(count(DISTINCT user_id) AS BIGINT) AS users_mes,
           CAST(count(receiver_id) AS BIGINT) AS sent_messages
    FROM message_actions
    WHERE timezone('UTC', "time") >= TIMESTAMP '2026-02-09 00:00:00' AND timezone('UTC', "time") < TIMESTAMP '2026-02-10 14:30:00'
    GROUP BY 1)
SELECT ts, CAST(ts AS DATE) AS date, strftime(ts, '%H:%M') AS hm, users_mes, sent_messages FROM messenger_slots
