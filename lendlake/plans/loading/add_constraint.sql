WITH genres AS (
    SELECT ['READING MATERIAL', 'ART BOOK', 'SCIENCE BOOK', 'BIOGRAPHY', 'PROFESSIONAL BOOK'] AS list
), changes (change_number, table_name, column_name, allowed) AS (
    SELECT 1, 'genders', 'gender_name', ['MALE', 'FEMALE', 'NOT APPLICABLE', 'NOT KNOWN']
    UNION ALL SELECT 2, 'book_types', 'type_name', list FROM genres
    UNION ALL SELECT 3, 'authorship', 'authorship_type', ['MAIN AUTHOR', 'CO-AUTHOR']
    UNION ALL SELECT 4, 'book_types', 'type_name', list || ['COMIC'] FROM genres
), stored (table_name, value) AS (
    SELECT 'genders', gender_name FROM genders
    UNION ALL SELECT 'book_types', type_name FROM book_types
    UNION ALL SELECT 'authorship', authorship_type FROM authorship
), staged AS (
    SELECT DISTINCT row_id, table_name,
           CASE table_name WHEN 'genders' THEN gender_name WHEN 'book_types' THEN type_name
                ELSE authorship_type END AS value
    FROM staged_rows
), tried AS (
    SELECT changes.*, count(stored.table_name) AS stored_rows,
           count(*) FILTER (NOT list_contains(allowed, upper(value))) AS failing_rows
    FROM changes LEFT JOIN stored ON stored.table_name = changes.table_name
    GROUP BY ALL
), after AS (
    SELECT *, last_value(CASE WHEN failing_rows = 0 THEN allowed END IGNORE NULLS)
                  OVER (PARTITION BY table_name ORDER BY change_number) AS in_force
    FROM tried
)
SELECT change_number, table_name, column_name, stored_rows, failing_rows, failing_rows = 0 AS applied,
       (SELECT count(*) FROM staged
        WHERE staged.table_name = after.table_name
          AND NOT list_contains(in_force, upper(value))) AS staged_refused
FROM after
