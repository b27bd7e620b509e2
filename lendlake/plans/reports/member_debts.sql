-- 2023-12-15 is a Friday outside summer, so a day costs 40.
WITH fees AS (
    SELECT user_id, 40 * (DATE '2023-12-15' - due_date) AS fee
    FROM book_loans JOIN book_instances USING (instance_id) JOIN libraries USING (library_id)
    WHERE due_date < DATE '2023-12-15'
)
SELECT user_name, coalesce(sum(fee)::VARCHAR, 'ČISTO') AS debt
FROM users LEFT JOIN fees USING (user_id)
GROUP BY ALL
ORDER BY user_name
