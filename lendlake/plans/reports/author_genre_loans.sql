WITH lent AS (SELECT book_id, loan_id FROM book_loans JOIN book_instances USING (instance_id))
SELECT author_id,
       concat_ws(' ', author_name, surname) AS author_full_name,
       type_name AS genre,
       count(loan_id) AS loan_count
FROM authorship
JOIN authors USING (author_id)
JOIN books USING (book_id)
JOIN book_types USING (book_type_id)
LEFT JOIN lent USING (book_id)
GROUP BY ALL
ORDER BY author_id, loan_count DESC, genre
