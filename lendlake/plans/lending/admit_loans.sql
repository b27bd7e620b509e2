WITH screened AS (
    SELECT DISTINCT request_id, user_id,
           CASE WHEN due_date < loan_date THEN 'bad_dates'
                WHEN loan_date IS NULL OR due_date IS NULL THEN 'missing_value'
                WHEN instance_id IS NOT NULL
                     AND instance_id NOT IN (SELECT instance_id FROM book_instances)
                  OR user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)
                THEN 'unknown_reference' END AS fault,
           (SELECT count(*) FROM book_loans WHERE user_id = loan_requests.user_id) AS held
    FROM loan_requests
), judged AS (
    SELECT request_id, user_id,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN user_id IS NOT NULL
                 AND held + row_number() OVER (PARTITION BY user_id, fault ORDER BY request_id) > 3
                THEN 'over_limit' ELSE 'accepted' END AS status
    FROM screened
)
SELECT *,
       CASE WHEN status = 'accepted'
            THEN (SELECT coalesce(max(loan_id), 0) FROM book_loans)
                 + row_number() OVER (PARTITION BY status ORDER BY request_id) END AS loan_id
FROM judged
