-- Pairs of attribute values ranked by loss of users on 2026-02-03 over the square root of the week's mean before.
WITH raw AS (
    SELECT CAST(timezone('UTC', "time") AS DATE) AS date, user_id,
           [{'n': 1, 'd': 'gender', 'v': coalesce(CAST(gender AS VARCHAR), 'unknown')},
            {'n': 2, 'd': 'age', 'v': coalesce(CAST(age AS VARCHAR), 'unknown')},
            {'n': 3, 'd': 'os', 'v': coalesce(os, 'unknown')},
            {'n': 4, 'd': 'source', 'v': coalesce(source, 'unknown')},
            {'n': 5, 'd': 'country', 'v': coalesce(country, 'unknown')},
            {'n': 6, 'd': 'city', 'v': coalesce(city, 'unknown')}] AS attributes
    FROM feed_actions WHERE CAST(timezone('UTC', "time") AS DATE) BETWEEN DATE '2026-01-27' AND DATE '2026-02-03'),
profiles AS (SELECT DISTINCT * FROM raw),
one AS (SELECT date, user_id, attributes, unnest(attributes) AS a FROM profiles),
two AS (SELECT date, user_id, a, unnest(attributes) AS b FROM one),
daily AS (
    SELECT a.d AS dimension_1, a.v AS value_1, b.d AS dimension_2, b.v AS value_2, date, count(DISTINCT user_id) AS users
    FROM two WHERE a.n < b.n GROUP BY ALL),
s AS (
    SELECT dimension_1, value_1, dimension_2, value_2,
           CAST(coalesce(sum(users) FILTER (WHERE date = DATE '2026-02-03'), 0) AS BIGINT) AS day_users,
           coalesce(sum(users) FILTER (WHERE date < DATE '2026-02-03'), 0) / 7.0 AS baseline_mean
    FROM daily GROUP BY ALL),
scored AS (
    SELECT *, baseline_mean - day_users AS loss, (baseline_mean - day_users) / baseline_mean AS loss_pct,
           round_even((baseline_mean - day_users) / sqrt(baseline_mean) * 1000000, 0) / 1000000 AS score
    FROM s WHERE baseline_mean > 0)
SELECT *, CAST(rank() OVER (ORDER BY score DESC) AS INTEGER) AS rank FROM scored
