WITH calendar AS (
    SELECT library_id, DATE '2023-01-01' + unnest(range(365))::INTEGER AS calendar_date
    FROM libraries
), loans AS (
    SELECT * FROM book_loans JOIN book_instances USING (instance_id)
)
SELECT calendar.library_id,
       calendar_date,
       count(*) FILTER (loan_date = calendar_date) AS started_count,
       count(*) FILTER (due_date = calendar_date) AS due_count,
       count(loan_id) AS open_count
FROM calendar
LEFT JOIN loans
       ON loans.library_id = calendar.library_id AND calendar_date BETWEEN loan_date AND due_date
GROUP BY ALL
