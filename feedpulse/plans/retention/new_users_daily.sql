-- Per day and source before 2026-02-15: active users, users first seen that day, and their share.
WITH act AS (
    SELECT DISTINCT source, user_id, CAST(timezone('UTC', "time") AS DATE) AS date
    FROM feed_actions
    WHERE "time" < TIMESTAMPTZ '2026-02-15 00:00:00+00' AND source IN ('ads', 'organic')),
first AS (SELECT source, user_id, min(date) AS date FROM act GROUP BY source, user_id),
new AS (SELECT date, source, count(*) AS new_users FROM first GROUP BY date, source),
active AS (SELECT date, source, count(*) AS active_users FROM act GROUP BY date, source)
SELECT a.date, a.source, CAST(a.active_users AS BIGINT) AS active_users,
       CAST(coalesce(n.new_users, 0) AS BIGINT) AS new_users,
       coalesce(n.new_users, 0) / a.active_users AS new_share
FROM active a LEFT JOIN new n ON n.date = a.date AND n.source = a.source
