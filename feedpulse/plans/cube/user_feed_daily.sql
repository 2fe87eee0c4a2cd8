-- Views and likes per (user, gender, age, os) on 2026-02-13.
SELECT user_id, DATE '2026-02-13' AS event_date, gender, age, os,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
FROM feed_actions
WHERE CAST(timezone('UTC', "time") AS DATE) = DATE '2026-02-13'
GROUP BY user_id, gender, age, os
