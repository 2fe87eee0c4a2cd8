-- Versions of each user's attributes with the dates they held.
WITH rows AS (
    SELECT user_id, "time", gender, age, country, city, os, source FROM feed_actions
    UNION ALL
    SELECT user_id, "time", gender, age, country, city, os, source FROM message_actions),
days AS (
    SELECT user_id, CAST(timezone('UTC', "time") AS DATE) AS date,
           first(gender ORDER BY "time" DESC, gender) FILTER (WHERE gender IS NOT NULL) AS gender,
           first(age ORDER BY "time" DESC, age) FILTER (WHERE age IS NOT NULL AND age <> 0) AS age,
           first(country ORDER BY "time" DESC, country) FILTER (WHERE country IS NOT NULL) AS country,
           first(city ORDER BY "time" DESC, city) FILTER (WHERE city IS NOT NULL) AS city,
           first(os ORDER BY "time" DESC, os) FILTER (WHERE os IS NOT NULL) AS os,
           first(source ORDER BY "time" DESC, source) FILTER (WHERE source IS NOT NULL) AS source
    FROM rows WHERE CAST(timezone('UTC', "time") AS DATE) BETWEEN DATE '2026-01-05' AND DATE '2026-02-15' GROUP BY ALL),
held AS (
    SELECT user_id, date,
           coalesce(last_value(gender IGNORE NULLS) OVER past, first_value(gender IGNORE NULLS) OVER future) AS gender,
           coalesce(last_value(age IGNORE NULLS) OVER past, first_value(age IGNORE NULLS) OVER future) AS age,
           coalesce(last_value(country IGNORE NULLS) OVER past, first_value(country IGNORE NULLS) OVER future) AS country,
           coalesce(last_value(city IGNORE NULLS) OVER past, first_value(city IGNORE NULLS) OVER future) AS city,
           coalesce(last_value(os IGNORE NULLS) OVER past, first_value(os IGNORE NULLS) OVER future) AS os,
           coalesce(last_value(source IGNORE NULLS) OVER past, first_value(source IGNORE NULLS) OVER future) AS source
    FROM days
    WINDOW past AS (PARTITION BY user_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           future AS (PARTITION BY user_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
starts AS (
    SELECT * FROM held
    WINDOW w AS (PARTITION BY user_id ORDER BY date)
    QUALIFY row_number() OVER w = 1
         OR gender IS DISTINCT FROM lag(gender) OVER w
         OR age IS DISTINCT FROM lag(age) OVER w
         OR country IS DISTINCT FROM lag(country) OVER w
         OR city IS DISTINCT FROM lag(city) OVER w
         OR os IS DISTINCT FROM lag(os) OVER w
         OR source IS DISTINCT FROM lag(source) OVER w)
SELECT user_id, date AS valid_from, CAST(lead(date) OVER (PARTITION BY user_id ORDER BY date) - 1 AS DATE) AS valid_to,
       CAST(gender AS INTEGER) AS gender, CAST(age AS INTEGER) AS age, country, city, os, source
FROM starts
