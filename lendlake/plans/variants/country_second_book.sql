WITH country_books AS (
    SELECT DISTINCT country_name, book_id, title, publication_date
    FROM countries
    JOIN authors USING (country_id)
    JOIN authorship USING (author_id)
    JOIN books USING (book_id)
)
SELECT * FROM country_books
QUALIFY row_number() OVER (PARTITION BY country_name ORDER BY publication_date, book_id) = 2
