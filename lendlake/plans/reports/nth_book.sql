SELECT author_id, country_name, title
FROM authorship
JOIN authors USING (author_id)
JOIN countries USING (country_id)
JOIN books USING (book_id)
QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY publication_date, book_id) = 2
ORDER BY author_id
