SELECT book_id,
       title,
       count(DISTINCT instance_id) AS copy_count,
       count(loan_id) AS loan_count,
       count(DISTINCT user_id) AS reader_count,
       count(*) FILTER (due_date >= DATE '2023-12-15') AS active_loan_count,
       max(loan_date) AS last_loan_date
FROM books LEFT JOIN book_instances USING (book_id) LEFT JOIN book_loans USING (instance_id)
GROUP BY ALL
