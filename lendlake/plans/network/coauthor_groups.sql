WITH RECURSIVE credits AS (
    SELECT author_id, book_id
    FROM authorship JOIN authors USING (author_id) JOIN books USING (book_id)
), coauthors AS (
    SELECT DISTINCT one.author_id AS reached, other.author_id AS neighbour
    FROM credits one JOIN credits other USING (book_id)
), reachable (author_id, reached) AS (
    SELECT author_id, author_id FROM authors
    UNION
    SELECT author_id, neighbour FROM reachable JOIN coauthors USING (reached)
)
SELECT author_id, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
