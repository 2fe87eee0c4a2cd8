-- Retention triangle by source.
WITH act AS (
    SELECT DISTINCT source, user_id, CAST(timezone('UTC', "time") AS DATE) AS date
    FROM feed_actions
    WHERE "time" < TIMESTAMPTZ '2026-02-15 00:00:00+00' AND source IN ('ads', 'organic')),
first AS (SELECT source, user_id, min(date) AS start_date FROM act GROUP BY source, user_id),
kept AS (SELECT * FROM first WHERE start_date >= DATE '2026-01-16'),
cells AS (
    SELECT a.source, k.start_date, a.date, count(*) AS active_users
    FROM act a JOIN kept k ON a.source = k.source AND a.user_id = k.user_id
    GROUP BY a.source, k.start_date, a.date),
sizes AS (SELECT source, start_date, count(*) AS cohort_size FROM kept GROUP BY source, start_date),
ret AS (
    SELECT c.source, c.start_date, c.date, CAST(c.active_users AS BIGINT) AS active_users,
           CAST(s.cohort_size AS BIGINT) AS cohort_size,
           round_even(c.active_users / s.cohort_size * 1000, 0) / 1000 AS retention_rate
    FROM cells c JOIN sizes s ON c.source = s.source AND c.start_date = s.start_date)
SELECT source, start_date, date, active_users, cohort_size, retention_rate, 1 - retention_rate AS churn_rate FROM ret
