-- Feed DAU, views, likes and CTR (2 places) on 2026-02-13, zeros on an empty day.
SELECT DATE '2026-02-13' AS day,
       CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       round_even(count(*) FILTER (WHERE action = 'like') / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) * 100, 0) / 100 AS ctr
FROM feed_actions WHERE CAST(timezone('UTC', "time") AS DATE) = DATE '2026-02-13'
