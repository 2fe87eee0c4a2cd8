-- The feed report row for 2026-02-13 with its five-line message.
WITH k AS (
    SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
           CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
           CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
           round_even(count(*) FILTER (WHERE action = 'like') / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) * 100, 0) / 100 AS ctr
    FROM feed_actions WHERE CAST(timezone('UTC', "time") AS DATE) = DATE '2026-02-13')
SELECT DATE '2026-02-13' AS report_date, dau, views, likes, ctr,
       'Feed report for 2026-02-13' || chr(10) || 'DAU: ' || format('{:,}', dau) || chr(10) ||
       'Views: ' || format('{:,}', views) || chr(10) || 'Likes: ' || format('{:,}', likes) || chr(10) ||
       'CTR: ' || coalesce(printf('%.2f', ctr), 'n/a') AS message
FROM k
