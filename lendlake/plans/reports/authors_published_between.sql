SELECT DISTINCT concat_ws(' ', author_name, surname) AS author_full_name
FROM authors
WHERE author_id IN (
    SELECT author_id FROM authorship JOIN books USING (book_id)
    WHERE year(publication_date) BETWEEN 2019 AND 2022
)
