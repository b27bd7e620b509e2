WITH stock AS (SELECT book_id, instance_id FROM book_instances JOIN books USING (book_id))
SELECT concat_ws(' ', author_name, surname) AS author_full_name,
       printf('€%.2f', sqrt(count(DISTINCT instance_id))) AS wealth
FROM authorship JOIN authors USING (author_id) LEFT JOIN stock USING (book_id)
GROUP BY author_id, author_name, surname
ORDER BY wealth DESC, author_id
LIMIT 10
