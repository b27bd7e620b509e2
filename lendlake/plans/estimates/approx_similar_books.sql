WITH readings AS (
    SELECT *, count(*) OVER (PARTITION BY book_id) AS readers
    FROM (
        SELECT DISTINCT book_id, user_id
        FROM book_loans JOIN book_instances USING (instance_id) JOIN books USING (book_id)
        WHERE user_id IS NOT NULL
    )
    QUALIFY readers >= 5
)
SELECT one.book_id, other.book_id AS other_book_id,
       count(*) / (one.readers + other.readers - count(*)) AS similarity
FROM readings one JOIN readings other USING (user_id)
WHERE one.book_id < other.book_id
GROUP BY one.book_id, other.book_id, one.readers, other.readers
HAVING similarity >= 0.5
