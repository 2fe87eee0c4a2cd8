-- Likes linearized against the control CTR (rounded half to even to 2 places) for pairs 0/3 and 1/2.
WITH u AS (
    SELECT exp_group, user_id,
           CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
           CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views
    FROM feed_actions
    WHERE CAST(timezone('UTC', "time") AS DATE) BETWEEN DATE '2026-01-19' AND DATE '2026-01-25'
      AND exp_group IN (0, 1, 2, 3)
    GROUP BY exp_group, user_id),
pairs AS (SELECT 0 AS control, 3 AS treatment UNION ALL SELECT 1, 2),
cc AS (
    SELECT p.control, p.treatment,
           round_even(sum(u.likes) / NULLIF(sum(u.views), 0) * 100, 0) / 100 AS control_ctr
    FROM pairs p JOIN u ON u.exp_group = p.control GROUP BY p.control, p.treatment)
SELECT p.control, p.treatment, u.exp_group, u.user_id, u.likes, u.views,
       round_even(u.likes / NULLIF(u.views, 0) * 100, 0) / 100 AS ctr, cc.control_ctr,
       round_even((u.likes - cc.control_ctr * u.views) * 100, 0) / 100 AS linearized_likes
FROM pairs p
JOIN u ON u.exp_group IN (p.control, p.treatment)
JOIN cc ON cc.control = p.control AND cc.treatment = p.treatment
