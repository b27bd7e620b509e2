WITH loans AS (
    SELECT user_id, DATE '2023-12-15' - due_date AS delay, library_name IS NOT NULL AS chargeable
    FROM book_loans
    JOIN users USING (user_id)
    LEFT JOIN book_instances USING (instance_id)
    LEFT JOIN libraries USING (library_id)
)
SELECT user_id,
       count(*) FILTER (delay <= 0) AS active_loans,
       count(*) FILTER (delay > 0) AS overdue_loans,
       coalesce(40 * sum(delay) FILTER (delay > 0 AND chargeable), 0)::BIGINT AS debt
FROM loans
GROUP BY ALL
