SELECT title, count(DISTINCT user_id) AS reader_count
FROM book_loans JOIN book_instances USING (instance_id) JOIN books USING (book_id)
GROUP BY ALL
ORDER BY reader_count DESC, title
