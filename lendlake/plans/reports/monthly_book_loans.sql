WITH december AS (SELECT * FROM book_loans WHERE strftime(loan_date, '%Y-%m') = '2023-12')
SELECT title, loan_date
FROM books
LEFT JOIN book_instances USING (book_id)
LEFT JOIN december USING (instance_id)
GROUP BY book_id, title, loan_date
ORDER BY title, loan_date
