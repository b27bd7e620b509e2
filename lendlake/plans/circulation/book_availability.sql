-- A copy can first be free on the report date itself or on the day after one of its loans ends.
WITH candidates AS (
    SELECT instance_id, DATE '2023-12-15' AS free_date FROM book_instances
    UNION
    SELECT instance_id, due_date + 1 FROM book_loans
    WHERE due_date >= DATE '2023-12-15' AND due_date < DATE '9999-12-31'
), first_free AS (
    SELECT instance_id, min(free_date) AS free_date
    FROM candidates
    WHERE NOT EXISTS (
        SELECT 1 FROM book_loans
        WHERE instance_id = candidates.instance_id AND free_date BETWEEN loan_date AND due_date
    )
    GROUP BY instance_id
)
SELECT book_id,
       library_id,
       count(*) AS copy_count,
       count(*) FILTER (free_date = DATE '2023-12-15') AS free_count,
       min(free_date) AS next_free_date
FROM book_instances
JOIN books USING (book_id)
JOIN libraries USING (library_id)
LEFT JOIN first_free USING (instance_id)
GROUP BY ALL
