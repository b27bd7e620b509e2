WITH counts AS (
    SELECT library_id, year(loan_date)::INTEGER AS loan_year, book_id, title, count(*) AS loan_count
    FROM book_loans
    JOIN book_instances USING (instance_id)
    JOIN books USING (book_id)
    JOIN libraries USING (library_id)
    GROUP BY ALL
), previous AS (
    SELECT library_id, loan_year + 1 AS loan_year, book_id, loan_count AS earlier FROM counts
)
SELECT library_id, loan_year, (row_number() OVER ranking)::INTEGER AS place,
       book_id, title, loan_count, coalesce(earlier, 0) AS previous_count
FROM counts LEFT JOIN previous USING (library_id, loan_year, book_id)
WINDOW ranking AS (PARTITION BY library_id, loan_year ORDER BY loan_count DESC, book_id)
QUALIFY place <= 5
