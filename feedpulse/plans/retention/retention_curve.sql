-- Per source and days since start, retention pooled over every cohort old enough to have that age.
WITH act AS (
    SELECT DISTINCT source, user_id, CAST(timezone('UTC', "time") AS DATE) AS date
    FROM feed_actions
    WHERE "time" < TIMESTAMPTZ '2026-02-15 00:00:00+00' AND source IN ('ads', 'organic')),
first AS (SELECT source, user_id, min(date) AS start_date FROM act GROUP BY source, user_id),
kept AS (SELECT * FROM first WHERE start_date >= DATE '2026-01-16'),
sizes AS (SELECT source, start_date, count(*) AS cohort_size FROM kept GROUP BY source, start_date),
ages AS (
    SELECT s.source, g.age AS age_days, count(*) AS cohorts, sum(s.cohort_size) AS cohort_users
    FROM sizes s, LATERAL (SELECT unnest(range(0, DATE '2026-02-15' - s.start_date)) AS age) g
    GROUP BY ALL),
back AS (
    SELECT a.source, a.date - k.start_date AS age_days, count(*) AS active_users
    FROM act a JOIN kept k ON a.source = k.source AND a.user_id = k.user_id
    GROUP BY ALL)
SELECT g.source, CAST(g.age_days AS INTEGER) AS age_days, CAST(g.cohorts AS BIGINT) AS cohorts,
       CAST(g.cohort_users AS BIGINT) AS cohort_users,
       CAST(coalesce(b.active_users, 0) AS BIGINT) AS active_users,
       coalesce(b.active_users, 0) / g.cohort_users AS retention_rate
FROM ages g LEFT JOIN back b ON b.source = g.source AND b.age_days = g.age_days
