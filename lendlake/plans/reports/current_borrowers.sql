SELECT DISTINCT user_name
FROM users
WHERE user_id IN (SELECT user_id FROM book_loans WHERE due_date >= DATE '2023-12-15')
