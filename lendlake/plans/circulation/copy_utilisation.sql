WITH loans AS (
    SELECT * FROM book_loans WHERE due_date >= loan_date AND loan_date <= DATE '2023-12-31'
), covered AS (
    SELECT DISTINCT instance_id,
           unnest(generate_series(greatest(loan_date - DATE '2023-01-01', 0),
                                  least(due_date - DATE '2023-01-01', 364))) AS day_of_year
    FROM loans
), busy AS (
    SELECT instance_id, count(*)::INTEGER AS busy_days FROM covered GROUP BY ALL
), latest AS (
    SELECT instance_id, max(loan_date) AS last_loan_date FROM loans GROUP BY ALL
)
SELECT instance_id, book_id, library_id,
       coalesce(busy_days, 0) AS days_out, days_out / 365 AS utilisation, last_loan_date
FROM book_instances LEFT JOIN busy USING (instance_id) LEFT JOIN latest USING (instance_id)
