-- The app report's daily feed table, 2026-01-02..2026-02-13.
WITH feed_daily AS (
    SELECT CAST(timezone('UTC', "time") AS DATE) AS date,
           CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
           CAST(count(DISTINCT post_id) AS BIGINT) AS posts,
           CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
           CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
           round_even(count(*) FILTER (WHERE action = 'like') / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) * 10000, 0) / 10000 AS ctr,
           CAST(count(DISTINCT user_id) FILTER (WHERE source = 'organic') AS BIGINT) AS organic_users,
           CAST(count(DISTINCT user_id) FILTER (WHERE source = 'ads') AS BIGINT) AS ads_users
    FROM feed_actions
    WHERE CAST(timezone('UTC', "time") AS DATE) BETWEEN DATE '2026-01-02' AND DATE '2026-02-13'
    GROUP BY 1)
SELECT * FROM feed_daily
