WITH literals (row_id, column_name, content) AS (
    SELECT row_id, 'date_of_birth', trim(date_of_birth, ' ')
    FROM staged_rows WHERE table_name = 'authors'
    UNION SELECT row_id, 'publication_date', trim(publication_date, ' ')
    FROM staged_rows WHERE table_name = 'books'
    UNION SELECT row_id, 'start_time', trim(start_time, ' ')
    FROM staged_rows WHERE table_name = 'libraries'
    UNION SELECT row_id, 'end_time', trim(end_time, ' ')
    FROM staged_rows WHERE table_name = 'libraries'
), parsed AS (
    SELECT *,
           CASE WHEN column_name LIKE '%date%' AND content NOT LIKE '0000%'
                 AND regexp_full_match(content, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(content AS DATE) END AS date_value,
           CASE WHEN column_name LIKE '%time' AND content < '24'
                 AND regexp_full_match(content, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]')
                THEN epoch(try_cast(content AS TIME))::INTEGER END AS seconds_value
    FROM literals
)
SELECT row_id,
       column_name,
       CASE WHEN content IS NULL THEN 'missing'
            WHEN date_value IS NULL AND seconds_value IS NULL THEN 'invalid'
            ELSE 'valid' END AS status,
       date_value,
       seconds_value
FROM parsed
