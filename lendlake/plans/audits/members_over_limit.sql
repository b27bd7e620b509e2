SELECT user_id,
       count(*) OVER (PARTITION BY user_id) AS loan_count,
       loan_id AS first_excess_loan_id,
       loan_date AS since
FROM book_loans
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY loan_id) = 4
