WITH loans AS (
    SELECT book_id, loan_date, due_date
    FROM book_loans JOIN book_instances USING (instance_id) JOIN books USING (book_id)
), busy_days AS (
    SELECT book_id, start_day, count(*) AS loans_out
    FROM (SELECT DISTINCT book_id, loan_date AS start_day FROM loans) JOIN loans USING (book_id)
    WHERE start_day BETWEEN loan_date AND due_date
    GROUP BY ALL
)
SELECT book_id,
       (SELECT count(*) FROM book_instances WHERE book_id = busy_days.book_id) AS copy_count,
       loans_out AS peak_loans,
       start_day AS peak_date
FROM busy_days
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY loans_out DESC, start_day) = 1
