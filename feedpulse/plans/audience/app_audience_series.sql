-- Distinct users of 1, 7 and 30 days per date, service and source, each window counted on its own.
WITH rows AS (
    SELECT user_id, CAST(timezone('UTC', "time") AS DATE) AS date, source, 'feed' AS service FROM feed_actions
    UNION ALL SELECT user_id, CAST(timezone('UTC', "time") AS DATE), source, 'messenger' FROM message_actions),
used AS (SELECT DISTINCT * FROM rows WHERE date BETWEEN DATE '2026-01-05' AND DATE '2026-02-15'),
spine AS (
    SELECT CAST(d AS DATE) AS date, service, source
    FROM (SELECT unnest(generate_series(DATE '2026-01-05', DATE '2026-02-15', INTERVAL 1 DAY)) AS d),
         (SELECT unnest(['feed', 'messenger', 'app']) AS service), (SELECT unnest(['organic', 'ads', 'all']) AS source))
SELECT s.date, s.service, s.source,
       count(DISTINCT u.user_id) FILTER (WHERE u.date = s.date) AS users,
       count(DISTINCT u.user_id) FILTER (WHERE u.date > s.date - 7) AS users_7d,
       count(DISTINCT u.user_id) AS users_30d
FROM spine s LEFT JOIN used u ON u.date <= s.date AND u.date > s.date - 30
     AND (s.service = 'app' OR u.service = s.service) AND (s.source = 'all' OR u.source = s.source)
GROUP BY ALL
