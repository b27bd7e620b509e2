WITH lead_authors AS (
    SELECT book_id, min(author_id) AS lead_author_id
    FROM authorship JOIN authors USING (author_id)
    WHERE upper(authorship_type) = 'MAIN AUTHOR'
    GROUP BY ALL
)
SELECT loan_id, date_trunc('month', loan_date)::DATE AS loan_month, loan_date, due_date, user_id,
       books.book_id, title, type_name AS genre, libraries.library_id, lead_author_id
FROM book_loans
LEFT JOIN book_instances copies USING (instance_id)
LEFT JOIN books ON books.book_id = copies.book_id
LEFT JOIN book_types USING (book_type_id)
LEFT JOIN libraries ON libraries.library_id = copies.library_id
LEFT JOIN lead_authors ON lead_authors.book_id = books.book_id
