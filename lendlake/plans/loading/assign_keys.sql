WITH given AS (
    SELECT DISTINCT row_id, table_name,
           CASE table_name
               WHEN 'genders' THEN gender_id WHEN 'book_types' THEN book_type_id
               WHEN 'countries' THEN country_id WHEN 'libraries' THEN library_id
               WHEN 'users' THEN user_id WHEN 'authors' THEN author_id WHEN 'books' THEN book_id
               WHEN 'authorship' THEN authorship_id WHEN 'book_instances' THEN instance_id
           END AS given_key
    FROM staged_rows
), targets (table_name, highest_stored) AS (
    SELECT 'genders', max(gender_id) FROM genders
    UNION ALL SELECT 'book_types', max(book_type_id) FROM book_types
    UNION ALL SELECT 'countries', max(country_id) FROM countries
    UNION ALL SELECT 'libraries', max(library_id) FROM libraries
    UNION ALL SELECT 'users', max(user_id) FROM users
    UNION ALL SELECT 'authors', max(author_id) FROM authors
    UNION ALL SELECT 'books', max(book_id) FROM books
    UNION ALL SELECT 'authorship', max(authorship_id) FROM authorship
    UNION ALL SELECT 'book_instances', max(instance_id) FROM book_instances
)
SELECT row_id,
       table_name,
       coalesce(
           given_key,
           coalesce(greatest(highest_stored, max(given_key) OVER (PARTITION BY table_name)), 0)
           + row_number() OVER (PARTITION BY table_name, given_key ORDER BY row_id)
       ) AS row_key,
       given_key IS NULL AS assigned
FROM given JOIN targets USING (table_name)
