WITH limits (table_name, column_name, max_length) AS (
    VALUES ('genders', 'gender_name', 30), ('book_types', 'type_name', 50),
           ('countries', 'country_name', 255), ('libraries', 'library_name', 255),
           ('authors', 'author_name', 255), ('authors', 'surname', 255),
           ('users', 'user_name', 255), ('books', 'title', 255),
           ('authorship', 'authorship_type', 20), ('book_instances', 'instance_code', 20)
), staged_texts AS (
    UNPIVOT staged_rows
    ON gender_name, type_name, country_name, library_name, user_name, author_name, surname, title,
       authorship_type, instance_code
    INTO NAME column_name VALUE content
), texts (source, table_name, column_name, row_key, content) AS (
    SELECT 'staged', table_name, column_name, row_id, content FROM staged_texts
    UNION SELECT 'stored', 'genders', 'gender_name', gender_id, gender_name FROM genders
    UNION SELECT 'stored', 'book_types', 'type_name', book_type_id, type_name FROM book_types
    UNION SELECT 'stored', 'countries', 'country_name', country_id, country_name FROM countries
    UNION SELECT 'stored', 'libraries', 'library_name', library_id, library_name FROM libraries
    UNION SELECT 'stored', 'users', 'user_name', user_id, user_name FROM users
    UNION SELECT 'stored', 'authors', 'author_name', author_id, author_name FROM authors
    UNION SELECT 'stored', 'authors', 'surname', author_id, surname FROM authors
    UNION SELECT 'stored', 'books', 'title', book_id, title FROM books
    UNION SELECT 'stored', 'authorship', 'authorship_type', authorship_id, authorship_type
          FROM authorship
    UNION SELECT 'stored', 'book_instances', 'instance_code', instance_id, instance_code
          FROM book_instances
)
SELECT source, table_name, column_name, row_key,
       length(rtrim(content, ' '))::INTEGER AS text_length, max_length
FROM texts JOIN limits USING (table_name, column_name)
WHERE text_length > max_length
