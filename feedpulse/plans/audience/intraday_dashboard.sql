-- Today's slots of the feed and the messenger side by side at 2026-02-10 14:30.
WITH feed_slots AS (
    SELECT time_bucket(INTERVAL '15 minutes', timezone('UTC', "time")) AS ts,
           CAST(count(DISTINCT user_id) AS BIGINT) AS users,
           CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
           CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
           round_even(count(*) FILTER (WHERE action = 'like') / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) * 10000, 0) / 10000 AS ctr
    FROM feed_actions
    WHERE timezone('UTC', "time") >= TIMESTAMP '2026-02-10 00:00:00' AND timezone('UTC', "time") < TIMESTAMP '2026-02-10 14:30:00'
    GROUP BY 1),
messenger_slots AS (
    SELECT time_bucket(INTERVAL '15 minutes', timezone('UTC', "time")) AS ts,
           CAST(count(DISTINCT user_id) AS BIGINT) AS users_mes,
           CAST(count(receiver_id) AS BIGINT) AS sent_messages
    FROM message_actions
    WHERE timezone('UTC', "time") >= TIMESTAMP '2026-02-10 00:00:00' AND timezone('UTC', "time") < TIMESTAMP '2026-02-10 14:30:00'
    GROUP BY 1)
SELECT coalesce(f.ts, m.ts) AS ts, f.users, f.views, f.likes, f.ctr, m.users_mes, m.sent_messages
FROM feed_slots f FULL OUTER JOIN messenger_slots m ON f.ts = m.ts
