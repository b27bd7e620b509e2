WITH RECURSIVE credits AS (
    SELECT DISTINCT author_id, book_id
    FROM authorship JOIN authors USING (author_id) JOIN books USING (book_id)
), most_published AS (
    SELECT author_id FROM credits GROUP BY author_id ORDER BY count(*) DESC, author_id LIMIT 1
), reached (author_id, distance) USING KEY (author_id) AS (
    SELECT author_id, 0 FROM most_published
    UNION ALL
    SELECT DISTINCT other.author_id, distance + 1
    FROM reached JOIN credits one USING (author_id) JOIN credits other USING (book_id)
    WHERE other.author_id NOT IN (SELECT author_id FROM recurring.reached)
)
SELECT author_id, distance FROM authors LEFT JOIN reached USING (author_id)
