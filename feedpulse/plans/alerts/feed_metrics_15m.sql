-- Feed slots from 2026-02-09 00:00 to the open slot at 2026-02-10 14:30.
WITH feed_slots AS (
    SELECT time_bucket(INTERVAL '15 minutes', timezone('UTC', "time")) AS ts,
           CAST(count(DISTINCT user_id) AS BIGINT) AS users,
           CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
           CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
           round_even(count(*) FILTER (WHERE action = 'like') / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) * 10000, 0) / 10000 AS ctr
    FROM feed_actions
    WHERE timezone('UTC', "time") >= TIMESTAMP '2026-02-09 00:00:00' AND timezone('UTC', "time") < TIMESTAMP '2026-02-10 14:30:00'
    GROUP BY 1)
SELECT ts, CAST(ts AS DATE) AS date, strftime(ts, '%H:%M') AS hm, users, views, likes, ctr FROM feed_slots
