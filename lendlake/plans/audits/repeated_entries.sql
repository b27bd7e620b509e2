WITH entries (table_name, row_key, first_key) AS (
    SELECT 'book_loans', loan_id,
           min(loan_id) OVER (PARTITION BY instance_id, user_id, loan_date, due_date)
    FROM book_loans
    UNION ALL
    SELECT 'authorship', authorship_id,
           min(authorship_id) OVER (PARTITION BY author_id, book_id, authorship_type)
    FROM authorship
)
SELECT * FROM entries WHERE row_key <> first_key
