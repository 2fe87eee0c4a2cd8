-- Retention by age of the largest ads cohort against the other ads cohorts pooled.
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
    FROM cells c JOIN sizes s ON c.source = s.source AND c.start_date = s.start_date),
ads AS (SELECT start_date, cohort_size FROM sizes WHERE source = 'ads'),
campaign AS (SELECT start_date FROM ads ORDER BY cohort_size DESC, start_date ASC LIMIT 1),
labelled AS (
    SELECT a.start_date, a.cohort_size,
           CASE WHEN a.start_date = c.start_date THEN 'campaign' ELSE 'other_ads' END AS cohort,
           c.start_date AS campaign_start
    FROM ads a, campaign c),
spine AS (
    SELECT l.cohort, l.campaign_start, g.age AS age_days, l.cohort_size
    FROM labelled l, LATERAL (SELECT unnest(range(0, DATE '2026-02-15' - l.start_date)) AS age) g),
sz AS (SELECT cohort, campaign_start, age_days, sum(cohort_size) AS cohort_users FROM spine GROUP BY ALL),
act_age AS (
    SELECT l.cohort, r.date - r.start_date AS age_days, sum(r.active_users) AS active_users
    FROM ret r JOIN labelled l ON r.start_date = l.start_date WHERE r.source = 'ads' GROUP BY ALL)
SELECT sz.cohort, sz.campaign_start, CAST(sz.age_days AS INTEGER) AS age_days,
       CAST(sz.cohort_users AS BIGINT) AS cohort_users,
       CAST(coalesce(a.active_users, 0) AS BIGINT) AS active_users,
       coalesce(a.active_users, 0) / sz.cohort_users AS retention_rate
FROM sz LEFT JOIN act_age a ON a.cohort = sz.cohort AND a.age_days = sz.age_days
