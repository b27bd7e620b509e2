WITH winners AS (
    SELECT book_id, left(title, 255) AS title,
           try_cast(trim(publication_date, ' ') AS DATE) AS published, book_type_id
    FROM staged_rows
    WHERE table_name = 'books'
      AND book_id IS NOT NULL
      AND length(rtrim(staged_rows.title, ' ')) <= 255
      AND regexp_full_match(publication_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
      AND published >= DATE '0001-01-01'
      AND (book_type_id IS NULL OR book_type_id IN (SELECT book_type_id FROM book_types))
    QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY entered_at DESC, row_id DESC) = 1
)
SELECT book_id, title, publication_date, book_type_id, 'unchanged' AS outcome
FROM books ANTI JOIN winners USING (book_id)
UNION ALL
SELECT winners.*,
       CASE WHEN books.book_id IS NULL THEN 'inserted'
            WHEN winners.title = books.title AND published = publication_date
             AND winners.book_type_id IS NOT DISTINCT FROM books.book_type_id THEN 'unchanged'
            ELSE 'updated' END
FROM winners LEFT JOIN books ON books.book_id = winners.book_id
