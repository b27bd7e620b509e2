WITH valid AS (
    SELECT DISTINCT *,
           (SELECT count(*) FROM book_loans WHERE user_id = loan_requests.user_id) AS held
    FROM loan_requests
    WHERE due_date >= loan_date
      AND (instance_id IS NULL OR instance_id IN (SELECT instance_id FROM book_instances))
), loans AS (
    SELECT user_id, instance_id, due_date, false AS is_new FROM book_loans
    UNION ALL
    SELECT user_id, instance_id, due_date, true FROM valid
    QUALIFY held + row_number() OVER (PARTITION BY user_id ORDER BY request_id) <= 3
)
SELECT user_id,
       count(*) FILTER (NOT is_new) AS stored_loans,
       count(*) FILTER (is_new) AS new_loans,
       coalesce(
           sum(40 * greatest(DATE '2024-12-31' - due_date, 0)) FILTER (library_name IS NOT NULL), 0
       )::BIGINT AS debt
FROM users
LEFT JOIN loans USING (user_id)
LEFT JOIN book_instances USING (instance_id)
LEFT JOIN libraries USING (library_id)
GROUP BY ALL
