-- Keys and required values are taken to be sound here; the job checks those as well.
WITH judged_genders AS (
    SELECT gender_id AS row_key,
           CASE WHEN length(rtrim(gender_name, ' ')) > 30 THEN 'too_long'
                WHEN upper(gender_name) NOT IN ('MALE', 'FEMALE', 'NOT APPLICABLE', 'NOT KNOWN')
                THEN 'bad_value' END AS fault
    FROM genders
), judged_genres AS (
    SELECT book_type_id AS row_key,
           CASE WHEN length(rtrim(type_name, ' ')) > 50 THEN 'too_long'
                WHEN upper(type_name) NOT IN ('READING MATERIAL', 'ART BOOK', 'SCIENCE BOOK',
                                              'BIOGRAPHY', 'PROFESSIONAL BOOK')
                THEN 'bad_value' END AS fault
    FROM book_types
), judged_countries AS (
    SELECT country_id AS row_key,
           CASE WHEN length(rtrim(country_name, ' ')) > 255 THEN 'too_long' END AS fault
    FROM countries
), judged_libraries AS (
    SELECT library_id AS row_key,
           CASE WHEN length(rtrim(library_name, ' ')) > 255 THEN 'too_long' END AS fault
    FROM libraries
), judged_users AS (
    SELECT user_id AS row_key,
           CASE WHEN length(rtrim(user_name, ' ')) > 255 THEN 'too_long' END AS fault
    FROM users
), judged_authors AS (
    SELECT author_id AS row_key,
           CASE WHEN greatest(length(rtrim(author_name, ' ')), length(rtrim(surname, ' '))) > 255
                THEN 'too_long'
                WHEN country_id IS NOT NULL AND country_id NOT IN (
                         SELECT row_key FROM judged_countries WHERE fault IS NULL)
                  OR gender_id IS NOT NULL
                     AND gender_id NOT IN (SELECT row_key FROM judged_genders WHERE fault IS NULL)
                THEN 'unknown_reference' END AS fault
    FROM authors
), judged_books AS (
    SELECT book_id AS row_key,
           CASE WHEN length(rtrim(title, ' ')) > 255 THEN 'too_long'
                WHEN book_type_id IS NOT NULL
                     AND book_type_id NOT IN (SELECT row_key FROM judged_genres WHERE fault IS NULL)
                THEN 'unknown_reference' END AS fault
    FROM books
), judged_credits AS (
    SELECT authorship_id AS row_key,
           CASE WHEN length(rtrim(authorship_type, ' ')) > 20 THEN 'too_long'
                WHEN upper(authorship_type) NOT IN ('MAIN AUTHOR', 'CO-AUTHOR') THEN 'bad_value'
                WHEN author_id IS NOT NULL
                     AND author_id NOT IN (SELECT row_key FROM judged_authors WHERE fault IS NULL)
                  OR book_id IS NOT NULL
                     AND book_id NOT IN (SELECT row_key FROM judged_books WHERE fault IS NULL)
                THEN 'unknown_reference' END AS fault
    FROM authorship
), judged_copies AS (
    SELECT instance_id AS row_key,
           CASE WHEN length(rtrim(instance_code, ' ')) > 20 THEN 'too_long'
                WHEN book_id IS NOT NULL
                     AND book_id NOT IN (SELECT row_key FROM judged_books WHERE fault IS NULL)
                  OR library_id IS NOT NULL AND library_id NOT IN (
                         SELECT row_key FROM judged_libraries WHERE fault IS NULL)
                THEN 'unknown_reference' END AS fault
    FROM book_instances
), screened_loans AS (
    SELECT loan_id, user_id,
           CASE WHEN due_date < loan_date THEN 'bad_dates'
                WHEN instance_id IS NOT NULL
                     AND instance_id NOT IN (SELECT row_key FROM judged_copies WHERE fault IS NULL)
                  OR user_id IS NOT NULL
                     AND user_id NOT IN (SELECT row_key FROM judged_users WHERE fault IS NULL)
                THEN 'unknown_reference' END AS flaw
    FROM book_loans
), judged_loans AS (
    SELECT loan_id AS row_key,
           CASE WHEN flaw IS NULL AND user_id IS NOT NULL
                 AND row_number() OVER (PARTITION BY user_id, flaw ORDER BY loan_id) > 3
                THEN 'over_limit' ELSE flaw END AS fault
    FROM screened_loans
), judged AS (
    SELECT 'genders' AS table_name, * FROM judged_genders
    UNION ALL SELECT 'book_types', * FROM judged_genres
    UNION ALL SELECT 'countries', * FROM judged_countries
    UNION ALL SELECT 'libraries', * FROM judged_libraries
    UNION ALL SELECT 'users', * FROM judged_users
    UNION ALL SELECT 'authors', * FROM judged_authors
    UNION ALL SELECT 'books', * FROM judged_books
    UNION ALL SELECT 'authorship', * FROM judged_credits
    UNION ALL SELECT 'book_instances', * FROM judged_copies
    UNION ALL SELECT 'book_loans', * FROM judged_loans
)
SELECT table_name, coalesce(fault, 'loaded') AS status,
       count(*) AS row_count, min(row_key) AS min_key, max(row_key) AS max_key
FROM judged
GROUP BY ALL
