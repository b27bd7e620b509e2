SELECT user_id,
       library_id,
       count(*) AS loan_count,
       count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share,
       count(*) OVER (PARTITION BY user_id) AS libraries_used
FROM book_loans
JOIN users USING (user_id)
JOIN book_instances USING (instance_id)
JOIN libraries USING (library_id)
GROUP BY user_id, library_id
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY count(*) DESC, max(loan_date) DESC, library_id
) = 1
