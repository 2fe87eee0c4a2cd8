-- Distinct active days per user and source before 2026-02-15.
WITH act AS (
    SELECT DISTINCT source, user_id, CAST(timezone('UTC', "time") AS DATE) AS date
    FROM feed_actions
    WHERE "time" < TIMESTAMPTZ '2026-02-15 00:00:00+00' AND source IN ('ads', 'organic')),
first AS (SELECT source, user_id, min(date) AS start_date FROM act GROUP BY source, user_id),
kept AS (SELECT * FROM first WHERE start_date >= DATE '2026-01-16')
SELECT source, user_id, date FROM act
