WITH records (table_name, record) AS (
    SELECT 'genders', to_json(genders) FROM genders
    UNION ALL SELECT 'book_types', to_json(book_types) FROM book_types
    UNION ALL SELECT 'countries', to_json(countries) FROM countries
    UNION ALL SELECT 'libraries', to_json(libraries) FROM libraries
    UNION ALL SELECT 'users', to_json(users) FROM users
    UNION ALL SELECT 'authors', to_json(authors) FROM authors
    UNION ALL SELECT 'books', to_json(books) FROM books
    UNION ALL SELECT 'authorship', to_json(authorship) FROM authorship
    UNION ALL SELECT 'book_instances', to_json(book_instances) FROM book_instances
    UNION ALL SELECT 'book_loans', to_json(book_loans) FROM book_loans
), declared AS (
    SELECT table_name, column_name, ordinal_position::INTEGER AS column_position
    FROM information_schema.columns
    WHERE table_name IN ('genders', 'book_types', 'countries', 'libraries', 'users', 'authors',
                         'books', 'authorship', 'book_instances', 'book_loans')
)
SELECT table_name, column_name, column_position,
       count(record) AS row_count,
       count(record) - count(record ->> column_name) AS null_count,
       count(DISTINCT record ->> column_name) AS distinct_count
FROM declared LEFT JOIN records USING (table_name)
GROUP BY ALL
