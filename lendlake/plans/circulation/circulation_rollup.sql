WITH loans AS (
    SELECT year(loan_date)::INTEGER AS loan_year, libraries.library_id, type_name AS genre,
           user_id, books.book_id
    FROM book_loans
    LEFT JOIN book_instances copies USING (instance_id)
    LEFT JOIN books ON books.book_id = copies.book_id
    LEFT JOIN book_types USING (book_type_id)
    LEFT JOIN libraries ON libraries.library_id = copies.library_id
)
SELECT grouping(loan_year, library_id, genre)::INTEGER AS rolled_up, loan_year, library_id, genre,
       count(*) AS loan_count,
       count(DISTINCT user_id) AS reader_count,
       count(DISTINCT book_id) AS book_count
FROM loans
GROUP BY CUBE (loan_year, library_id, genre)
HAVING loan_count > 0
