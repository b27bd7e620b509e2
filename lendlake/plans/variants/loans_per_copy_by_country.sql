WITH country_books AS (
    SELECT DISTINCT country_name, book_id
    FROM countries
    JOIN authors USING (country_id)
    JOIN authorship USING (author_id)
    JOIN books USING (book_id)
)
SELECT country_name,
       count(DISTINCT instance_id) AS copy_count,
       count(loan_id) AS loan_count,
       loan_count / nullif(copy_count, 0) AS loans_per_copy
FROM (SELECT DISTINCT country_name FROM countries)
LEFT JOIN country_books USING (country_name)
LEFT JOIN book_instances USING (book_id)
LEFT JOIN book_loans USING (instance_id)
GROUP BY country_name
