-- Per group and bucket (MD5-based hash of the user id modulo 50), the ratio-of-sums CTR.
WITH u AS (
    SELECT exp_group, user_id,
           CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
           CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views
    FROM feed_actions
    WHERE CAST(timezone('UTC', "time") AS DATE) BETWEEN DATE '2026-01-19' AND DATE '2026-01-25'
      AND exp_group IN (1, 2)
    GROUP BY exp_group, user_id),
b AS (SELECT *, CAST(('0x' || substr(md5(CAST(user_id AS VARCHAR)), 1, 8))::BIGINT % 50 AS INTEGER) AS bucket FROM u)
SELECT exp_group, bucket, CAST(count(*) AS BIGINT) AS users, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(views) AS BIGINT) AS views, sum(likes) / NULLIF(sum(views), 0) AS bucket_ctr
FROM b GROUP BY exp_group, bucket
