-- Feed DAU, views, likes and CTR for each of the seven days before 2026-02-14.
WITH rows AS (
    SELECT CAST(timezone('UTC', "time") AS DATE) AS date, user_id, action
    FROM feed_actions
    WHERE CAST(timezone('UTC', "time") AS DATE) BETWEEN DATE '2026-02-07' AND DATE '2026-02-13'
)
SELECT date,
       CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       round_even(count(*) FILTER (WHERE action = 'like') / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) * 10000, 0) / 10000 AS ctr
FROM rows
GROUP BY date
