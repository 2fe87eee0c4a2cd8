-- Long (date, metric, value) series of feed DAU, views, likes and CTR for 2026-02-07..13.
WITH d AS (
    SELECT CAST(timezone('UTC', "time") AS DATE) AS date, CAST(count(DISTINCT user_id) AS DOUBLE) AS dau,
           CAST(count(*) FILTER (WHERE action = 'view') AS DOUBLE) AS views,
           CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) AS likes,
           round_even(count(*) FILTER (WHERE action = 'like') / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) * 10000, 0) / 10000 AS ctr
    FROM feed_actions
    WHERE CAST(timezone('UTC', "time") AS DATE) BETWEEN DATE '2026-02-07' AND DATE '2026-02-13'
    GROUP BY 1)
SELECT date, 'dau' AS metric, dau AS value FROM d
UNION ALL SELECT date, 'views', views FROM d
UNION ALL SELECT date, 'likes', likes FROM d
UNION ALL SELECT date, 'ctr', ctr FROM d
