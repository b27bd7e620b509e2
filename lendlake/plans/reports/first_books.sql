SELECT author_id, concat_ws(' ', author_name, surname) AS author_full_name, title
FROM authorship JOIN authors USING (author_id) JOIN books USING (book_id)
QUALIFY rank() OVER (PARTITION BY author_id ORDER BY publication_date) = 1
ORDER BY author_id, title
