SELECT title, count(*) AS active_loan_count
FROM book_loans JOIN book_instances USING (instance_id) JOIN books USING (book_id)
WHERE due_date >= DATE '2023-12-15'
GROUP BY title
HAVING active_loan_count >= 10
ORDER BY active_loan_count DESC, title
