WITH windowed AS (
    SELECT loan_date - (isodow(loan_date) - 1 + unnest([0, 7, 14, 21]))::INTEGER AS window_start,
           title
    FROM book_loans JOIN book_instances USING (instance_id) JOIN books USING (book_id)
)
SELECT window_start, title, count(*) AS loan_count
FROM windowed
GROUP BY window_start, title
HAVING loan_count >= 10
