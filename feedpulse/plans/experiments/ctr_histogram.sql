-- Histogram of user CTR per group, 50 bins with edges shared by groups 1 and 2.
WITH u AS (
    SELECT exp_group, user_id,
           CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
           CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views
    FROM feed_actions
    WHERE CAST(timezone('UTC', "time") AS DATE) BETWEEN DATE '2026-01-19' AND DATE '2026-01-25'
      AND exp_group IN (1, 2)
    GROUP BY exp_group, user_id),
v AS (SELECT exp_group, likes / NULLIF(views, 0) AS x FROM u WHERE views > 0),
e AS (SELECT min(x) AS lo, (max(x) - min(x)) / 50 AS width FROM v),
b AS (
    SELECT exp_group, CASE WHEN e.width = 0 THEN 0
                           ELSE least(CAST(floor((x - e.lo) / e.width) AS INTEGER), 49) END AS bin, e.lo, e.width
    FROM v, e)
SELECT exp_group, bin, lo + bin * width AS bin_low, lo + bin * width + width AS bin_high,
       CAST(count(*) AS BIGINT) AS users
FROM b GROUP BY exp_group, bin, lo, width
