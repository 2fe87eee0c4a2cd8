-- Per group and user, likes, views and CTR in the A/B week 2026-01-19..25, groups 1 and 2.
WITH u AS (
    SELECT exp_group, user_id,
           CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
           CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views
    FROM feed_actions
    WHERE CAST(timezone('UTC', "time") AS DATE) BETWEEN DATE '2026-01-19' AND DATE '2026-01-25'
      AND exp_group IN (1, 2)
    GROUP BY exp_group, user_id)
SELECT exp_group, user_id, likes, views, likes / NULLIF(views, 0) AS ctr FROM u
