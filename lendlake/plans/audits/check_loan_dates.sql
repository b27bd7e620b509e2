SELECT 'book_loans' AS table_name, loan_id AS row_key, loan_date, due_date
FROM book_loans WHERE due_date < loan_date
UNION
SELECT 'loan_requests', request_id, loan_date, due_date
FROM loan_requests WHERE due_date < loan_date
