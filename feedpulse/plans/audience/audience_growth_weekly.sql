-- Per source and week: users who are new, stayed, came back or left.
WITH rows AS (
    SELECT user_id, CAST(timezone('UTC', "time") AS DATE) AS date, source FROM feed_actions
    UNION ALL SELECT user_id, CAST(timezone('UTC', "time") AS DATE), source FROM message_actions),
act AS (
    SELECT DISTINCT source, user_id, CAST(date_trunc('week', date) AS DATE) AS week FROM rows
    WHERE date BETWEEN DATE '2026-01-05' AND DATE '2026-02-15' AND source IN ('ads', 'organic') AND user_id IS NOT NULL),
users AS (SELECT source, user_id, min(week) AS first_week FROM act GROUP BY ALL),
weeks AS (SELECT CAST(unnest(generate_series(DATE '2026-01-05', DATE '2026-02-09', INTERVAL 7 DAY)) AS DATE) AS week),
state AS (
    SELECT s.source, w.week, u.first_week, a.week IS NOT NULL AS now, b.week IS NOT NULL AS before
    FROM weeks w CROSS JOIN (SELECT unnest(['ads', 'organic']) AS source) s
    LEFT JOIN users u ON u.source = s.source
    LEFT JOIN act a ON a.source = u.source AND a.user_id = u.user_id AND a.week = w.week
    LEFT JOIN act b ON b.source = u.source AND b.user_id = u.user_id AND b.week = w.week - 7)
SELECT source, week, count(*) FILTER (WHERE now) AS active_users,
       count(*) FILTER (WHERE now AND first_week = week) AS new_users,
       count(*) FILTER (WHERE now AND before) AS retained_users,
       count(*) FILTER (WHERE now AND NOT before AND first_week < week) AS returned_users,
       count(*) FILTER (WHERE before AND NOT now) AS gone_users
FROM state GROUP BY source, week
