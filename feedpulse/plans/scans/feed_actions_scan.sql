-- Feed rows dated 2026-01-19..25 (UTC), all columns, timestamps as UTC.
SELECT user_id, post_id, action, timezone('UTC', "time") AS "time", gender, age, country, city, os, source, exp_group,
       timezone('UTC', received_at) AS received_at
FROM feed_actions
WHERE CAST(timezone('UTC', "time") AS DATE) BETWEEN DATE '2026-01-19' AND DATE '2026-01-25'
