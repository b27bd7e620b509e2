WITH entries AS (
    SELECT title, publication_date, format('{}, {}.', surname, author_name) AS entry
    FROM book_types
    JOIN books USING (book_type_id)
    JOIN authorship USING (book_id)
    JOIN authors USING (author_id)
    WHERE type_name = 'Science Book'
)
SELECT title, publication_date, string_agg(entry, '; ' ORDER BY entry) AS authors
FROM entries
GROUP BY ALL
