WITH december AS (
    SELECT book_id, loan_id, loan_date
    FROM book_loans JOIN book_instances USING (instance_id)
    WHERE strftime(loan_date, '%Y-%m') = '2023-12'
)
SELECT book_id, title, loan_id, loan_date FROM books LEFT JOIN december USING (book_id)
