WITH lists (table_name, allowed) AS (
    VALUES ('genders', ['MALE', 'FEMALE', 'NOT APPLICABLE', 'NOT KNOWN']),
           ('book_types', ['READING MATERIAL', 'ART BOOK', 'SCIENCE BOOK', 'BIOGRAPHY',
                           'PROFESSIONAL BOOK']),
           ('authorship', ['MAIN AUTHOR', 'CO-AUTHOR'])
), listed (source, table_name, row_key, content) AS (
    SELECT 'stored', 'genders', gender_id, gender_name FROM genders
    UNION SELECT 'stored', 'book_types', book_type_id, type_name FROM book_types
    UNION SELECT 'stored', 'authorship', authorship_id, authorship_type FROM authorship
    UNION SELECT 'staged', table_name, row_id,
                 CASE table_name WHEN 'genders' THEN gender_name WHEN 'book_types' THEN type_name
                      ELSE authorship_type END
          FROM staged_rows
)
SELECT source, table_name, row_key, content AS bad_value
FROM listed JOIN lists USING (table_name)
WHERE NOT list_contains(allowed, upper(content))
