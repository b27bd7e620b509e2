WITH calls AS (
    SELECT DISTINCT request_id, instance_id, user_id, requested_at::DATE AS loan_date,
           instance_id IS NOT NULL AND instance_id NOT IN (SELECT instance_id FROM book_instances)
           OR user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users) AS dangling,
           (SELECT count(*) FROM book_loans WHERE user_id = loan_requests.user_id) AS held
    FROM loan_requests
), judged AS (
    SELECT *,
           CASE WHEN dangling THEN 'unknown_reference'
                WHEN user_id IS NOT NULL
                 AND held + count(*) OVER (PARTITION BY user_id, dangling ORDER BY request_id) > 3
                THEN 'over_limit' ELSE 'accepted' END AS status
    FROM calls
)
SELECT request_id,
       CASE WHEN status = 'accepted'
            THEN (SELECT coalesce(max(loan_id), 0) FROM book_loans)
                 + row_number() OVER (PARTITION BY status ORDER BY request_id) END AS loan_id,
       instance_id,
       user_id,
       loan_date,
       loan_date + 20 AS due_date,
       CASE WHEN book_type_id = 1 AND month(loan_date) NOT BETWEEN 6 AND 9 THEN 50
            WHEN isodow(loan_date) >= 6 THEN 20
            WHEN month(loan_date) BETWEEN 6 AND 9 THEN 30
            ELSE 40 END AS fee_per_day,
       status
FROM judged LEFT JOIN book_instances USING (instance_id) LEFT JOIN books USING (book_id)
