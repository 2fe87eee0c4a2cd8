-- Per group: users, likes, views, mean user CTR and global CTR in the A/B week.
WITH u AS (
    SELECT exp_group, user_id,
           CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
           CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views
    FROM feed_actions
    WHERE CAST(timezone('UTC', "time") AS DATE) BETWEEN DATE '2026-01-19' AND DATE '2026-01-25'
      AND exp_group IN (1, 2)
    GROUP BY exp_group, user_id)
SELECT exp_group, CAST(count(*) AS BIGINT) AS users, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(views) AS BIGINT) AS views, avg(likes / NULLIF(views, 0)) AS mean_ctr,
       sum(likes) / NULLIF(sum(views), 0) AS global_ctr
FROM u GROUP BY exp_group
