WITH gaps AS (
    SELECT user_id, requested_at,
           requested_at - lag(requested_at) OVER (PARTITION BY user_id ORDER BY requested_at) AS gap
    FROM (SELECT DISTINCT * FROM loan_requests)
    WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (gap > INTERVAL 30 MINUTE)
               OVER (PARTITION BY user_id ORDER BY requested_at) AS visit
    FROM gaps
)
SELECT user_id,
       min(requested_at) AS first_at,
       max(requested_at) AS last_at,
       count(*) AS request_count
FROM numbered
GROUP BY user_id, visit
