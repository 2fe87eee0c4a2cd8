-- Visits to both services by starting date and path; a pause of over 30 minutes ends a visit.
WITH rows AS (
    SELECT user_id, "time", 'feed' AS service FROM feed_actions
    WHERE CAST(timezone('UTC', "time") AS DATE) BETWEEN DATE '2026-01-05' AND DATE '2026-02-15'
    UNION ALL
    SELECT user_id, "time", 'messenger' FROM message_actions
    WHERE CAST(timezone('UTC', "time") AS DATE) BETWEEN DATE '2026-01-05' AND DATE '2026-02-15'),
gaps AS (
    SELECT *, epoch_us("time") - lag(epoch_us("time")) OVER (PARTITION BY user_id ORDER BY "time") > 1800000000 AS fresh FROM rows),
numbered AS (
    SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY user_id ORDER BY "time") AS visit FROM gaps),
visits AS (
    SELECT user_id, visit, count(*) AS actions, min("time") AS first, max("time") AS last,
           min("time") FILTER (WHERE service = 'feed') AS feed, min("time") FILTER (WHERE service = 'messenger') AS messenger
    FROM numbered GROUP BY user_id, visit)
SELECT CAST(timezone('UTC', first) AS DATE) AS date,
       CASE WHEN messenger IS NULL THEN 'feed' WHEN feed IS NULL THEN 'messenger'
            WHEN feed <= messenger THEN 'feed_first' ELSE 'messenger_first' END AS path,
       CAST(count(*) AS BIGINT) AS visits, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(sum(actions) AS BIGINT) AS actions, median((epoch_us(last) - epoch_us(first)) / 60000000.0) AS median_minutes
FROM visits GROUP BY ALL
