WITH loans AS (SELECT * FROM book_loans WHERE due_date >= loan_date)
SELECT later.loan_id, instance_id, count(*) AS clash_count, max(earlier.due_date) AS out_until
FROM loans later JOIN loans earlier USING (instance_id)
WHERE (earlier.loan_date, earlier.loan_id) < (later.loan_date, later.loan_id)
  AND earlier.due_date >= later.loan_date
GROUP BY ALL
