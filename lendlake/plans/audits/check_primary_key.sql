WITH given AS (
    SELECT DISTINCT row_id, table_name,
           CASE table_name
               WHEN 'genders' THEN gender_id WHEN 'book_types' THEN book_type_id
               WHEN 'countries' THEN country_id WHEN 'libraries' THEN library_id
               WHEN 'users' THEN user_id WHEN 'authors' THEN author_id WHEN 'books' THEN book_id
               WHEN 'authorship' THEN authorship_id WHEN 'book_instances' THEN instance_id
           END AS row_key
    FROM staged_rows
    WHERE table_name IN ('genders', 'book_types', 'countries', 'libraries', 'users', 'authors',
                         'books', 'authorship', 'book_instances')
), stored_keys (table_name, row_key) AS (
    SELECT 'genders', gender_id FROM genders
    UNION ALL SELECT 'book_types', book_type_id FROM book_types
    UNION ALL SELECT 'countries', country_id FROM countries
    UNION ALL SELECT 'libraries', library_id FROM libraries
    UNION ALL SELECT 'users', user_id FROM users
    UNION ALL SELECT 'authors', author_id FROM authors
    UNION ALL SELECT 'books', book_id FROM books
    UNION ALL SELECT 'authorship', authorship_id FROM authorship
    UNION ALL SELECT 'book_instances', instance_id FROM book_instances
)
SELECT table_name, row_id, 'null_key' AS rule, row_key FROM given WHERE row_key IS NULL
UNION ALL
SELECT table_name, row_id, 'key_stored', row_key
FROM given JOIN stored_keys USING (table_name, row_key)
UNION ALL
SELECT table_name, row_id, 'key_repeated', row_key
FROM given QUALIFY count(row_key) OVER (PARTITION BY table_name, row_key) > 1
