WITH entries AS (
    SELECT DISTINCT book_id, author_id,
           format('{}, {}.', surname, left(ltrim(author_name, ' '), 1)) AS entry
    FROM authorship JOIN authors USING (author_id)
    WHERE upper(authorship_type) = 'MAIN AUTHOR'
)
SELECT book_id, title, publication_date, string_agg(entry, '; ' ORDER BY entry) AS main_authors
FROM books JOIN book_types USING (book_type_id) LEFT JOIN entries USING (book_id)
WHERE type_name = 'Science Book'
GROUP BY ALL
