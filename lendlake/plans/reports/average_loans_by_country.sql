WITH lent AS (
    SELECT loan_id
    FROM book_loans JOIN book_instances USING (instance_id) JOIN books USING (book_id)
)
SELECT DISTINCT country_name,
       (SELECT count(*) FROM lent) / (SELECT nullif(count(*), 0) FROM books) AS avg_loans
FROM countries
