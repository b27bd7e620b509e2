WITH unmatched (table_name, column_name, row_key, missing_id) AS (
    SELECT 'authors', 'country_id', author_id, country_id
    FROM authors ANTI JOIN countries USING (country_id)
    UNION ALL SELECT 'authors', 'gender_id', author_id, gender_id
    FROM authors ANTI JOIN genders USING (gender_id)
    UNION ALL SELECT 'books', 'book_type_id', book_id, book_type_id
    FROM books ANTI JOIN book_types USING (book_type_id)
    UNION ALL SELECT 'authorship', 'author_id', authorship_id, author_id
    FROM authorship ANTI JOIN authors USING (author_id)
    UNION ALL SELECT 'authorship', 'book_id', authorship_id, book_id
    FROM authorship ANTI JOIN books USING (book_id)
    UNION ALL SELECT 'book_instances', 'book_id', instance_id, book_id
    FROM book_instances ANTI JOIN books USING (book_id)
    UNION ALL SELECT 'book_instances', 'library_id', instance_id, library_id
    FROM book_instances ANTI JOIN libraries USING (library_id)
    UNION ALL SELECT 'book_loans', 'instance_id', loan_id, instance_id
    FROM book_loans ANTI JOIN book_instances USING (instance_id)
    UNION ALL SELECT 'book_loans', 'user_id', loan_id, user_id
    FROM book_loans ANTI JOIN users USING (user_id)
)
SELECT * FROM unmatched WHERE missing_id IS NOT NULL
