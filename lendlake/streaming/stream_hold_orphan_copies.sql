SELECT DISTINCT row_id, book_id,
       CASE WHEN book_id IS NULL THEN 'no_book'
            WHEN book_id IN (SELECT book_id FROM books) THEN 'stored_book'
            WHEN book_id IN (SELECT book_id FROM staged_rows WHERE table_name = 'books')
            THEN 'staged_book'
            ELSE 'waiting' END AS status
FROM staged_rows
WHERE table_name = 'book_instances'
