-- Days on which users of the largest ads cohort, and of the other ads cohorts, came back within 14 days.
WITH ads AS (
    SELECT user_id, CAST(timezone('UTC', "time") AS DATE) AS date FROM feed_actions
    WHERE "time" < TIMESTAMPTZ '2026-02-15 00:00:00+00' AND source = 'ads'),
first AS (SELECT user_id, min(date) AS start_date FROM ads GROUP BY user_id HAVING min(date) >= DATE '2026-01-16'),
campaign AS (SELECT start_date FROM first GROUP BY start_date ORDER BY count(*) DESC, start_date LIMIT 1),
followed AS (
    SELECT CASE WHEN f.start_date = (SELECT start_date FROM campaign) THEN 'campaign' ELSE 'other_ads' END AS cohort,
           f.user_id, CAST(count(DISTINCT a.date) AS INTEGER) AS active_days, count(a.date) AS actions
    FROM first f LEFT JOIN ads a ON a.user_id = f.user_id AND a.date > f.start_date AND a.date <= f.start_date + 14
    WHERE f.start_date + 14 < DATE '2026-02-15' GROUP BY ALL)
SELECT cohort, active_days, count(*) AS users, count(*) / sum(count(*)) OVER (PARTITION BY cohort) AS user_share,
       CAST(sum(actions) AS BIGINT) AS actions
FROM followed GROUP BY cohort, active_days
