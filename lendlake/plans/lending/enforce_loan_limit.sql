WITH queued AS (
    SELECT request_id, user_id,
           (SELECT count(*) FROM book_loans WHERE user_id = requests.user_id) AS held,
           row_number() OVER (PARTITION BY user_id ORDER BY request_id) - 1 AS ahead
    FROM (SELECT DISTINCT * FROM loan_requests) requests
)
SELECT request_id,
       user_id,
       CASE WHEN user_id IS NULL THEN 0
            ELSE held + least(ahead, greatest(3 - held, 0)) END AS loans_before,
       loans_before < 3 AS accepted
FROM queued
