WITH loans AS (
    SELECT * FROM book_loans WHERE user_id IS NOT NULL AND due_date >= loan_date
), start_days AS (
    SELECT user_id,
           start_day,
           count(*) FILTER (loan_date = start_day) AS started,
           max(due_date) FILTER (loan_date = start_day) AS last_due,
           count(*) FILTER (due_date >= start_day) AS loans_out,
           bool_and(loan_date = start_day) AS opens_spell
    FROM (SELECT DISTINCT user_id, loan_date AS start_day FROM loans) JOIN loans USING (user_id)
    WHERE start_day BETWEEN loan_date AND due_date + 1
    GROUP BY ALL
), placed AS (
    SELECT *,
           max(start_day) FILTER (opens_spell)
               OVER (PARTITION BY user_id ORDER BY start_day) AS spell_start
    FROM start_days
)
SELECT user_id, spell_start, max(last_due) AS spell_end, sum(started)::BIGINT AS loan_count,
       max(loans_out) AS peak_loans, peak_loans > 3 AS over_limit
FROM placed
GROUP BY user_id, spell_start
