WITH changes (table_name, column_name, old_limit, new_limit) AS (
    VALUES ('genders', 'gender_name', 10, 30), ('books', 'title', 255, 100)
), lengths (table_name, text_length) AS (
    SELECT 'genders', length(rtrim(gender_name, ' ')) FROM genders
    UNION ALL SELECT 'books', length(rtrim(title, ' ')) FROM books
)
SELECT table_name, column_name, old_limit, new_limit,
       max(text_length)::INTEGER AS longest,
       count(*) FILTER (text_length > old_limit) AS rows_over_old,
       count(*) FILTER (text_length > new_limit) AS rows_over_new,
       rows_over_new = 0 AS applied
FROM changes LEFT JOIN lengths USING (table_name)
GROUP BY table_name, column_name, old_limit, new_limit
