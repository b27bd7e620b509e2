WITH pairs AS (
    SELECT DISTINCT author_id, concat_ws(' ', author_name, surname) AS author_full_name, book_id
    FROM authorship JOIN authors USING (author_id) JOIN books USING (book_id)
), shares AS (
    SELECT *,
           (SELECT count(*) FROM book_instances WHERE book_id = pairs.book_id) AS copies,
           count(*) OVER (PARTITION BY book_id) AS book_authors
    FROM pairs
), totals AS (
    SELECT author_id, author_full_name, sum(sqrt(copies / book_authors)) AS wealth
    FROM shares GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY round(wealth, 6) DESC, author_id))::INTEGER AS place, *
FROM totals
ORDER BY place
LIMIT 10
