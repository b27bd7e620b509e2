SELECT library_id,
       date_trunc('month', loan_date)::DATE AS loan_month,
       count(*) AS loan_count,
       count(DISTINCT user_id) AS reader_count,
       max(loan_id) AS last_loan_id
FROM book_loans
LEFT JOIN (FROM book_instances JOIN libraries USING (library_id)) USING (instance_id)
GROUP BY ALL
