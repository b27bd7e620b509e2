WITH folded AS (
    SELECT book_id, publication_date,
           trim(regexp_replace(lower(nfc_normalize(title)), '[ \t\r\n]+', ' ', 'g'), ' ') AS title
    FROM books
)
SELECT book_id,
       min(book_id) OVER (PARTITION BY publication_date, title) AS kept_book_id,
       (SELECT count(*) FROM book_instances WHERE book_id = folded.book_id) AS copies_moved,
       (SELECT count(*) FROM authorship WHERE book_id = folded.book_id) AS credits_moved
FROM folded
WHERE title <> ''
QUALIFY book_id <> kept_book_id
