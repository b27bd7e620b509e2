WITH overdue AS (
    SELECT library_id, user_id, DATE '2023-12-15' - due_date AS delay
    FROM book_loans JOIN book_instances USING (instance_id) JOIN libraries USING (library_id)
    WHERE delay > 0
)
SELECT library_id,
       CASE WHEN delay > 365 THEN '366+' WHEN delay > 90 THEN '91-365' WHEN delay > 30 THEN '31-90'
            ELSE '1-30' END AS age_band,
       count(*) AS loan_count,
       count(DISTINCT user_id) AS member_count,
       (40 * sum(delay))::BIGINT AS fees
FROM overdue
GROUP BY ALL
