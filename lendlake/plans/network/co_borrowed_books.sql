WITH readings AS (
    SELECT *, count(*) OVER (PARTITION BY book_id) AS readers
    FROM (
        SELECT DISTINCT book_id, user_id
        FROM book_loans JOIN book_instances USING (instance_id) JOIN books USING (book_id)
        WHERE user_id IS NOT NULL
    )
), pairs AS (
    SELECT one.book_id, other.book_id AS other_book_id, one.readers, count(*) AS shared_readers
    FROM readings one JOIN readings other USING (user_id)
    WHERE one.book_id <> other.book_id
    GROUP BY ALL
)
SELECT book_id, (row_number() OVER ranking)::INTEGER AS place, other_book_id, shared_readers,
       shared_readers / readers AS confidence
FROM pairs
WHERE shared_readers >= 3
WINDOW ranking AS (PARTITION BY book_id ORDER BY shared_readers DESC, other_book_id)
QUALIFY place <= 5
