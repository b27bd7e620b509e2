WITH cohorts AS (
    SELECT user_id, date_trunc('month', min(loan_date))::DATE AS cohort_month
    FROM book_loans JOIN users USING (user_id)
    GROUP BY ALL
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL
)
SELECT cohort_month,
       date_diff('month', cohort_month, loan_date)::INTEGER AS months_since,
       count(DISTINCT user_id) AS active_members,
       cohort_size,
       active_members / cohort_size AS retention
FROM book_loans JOIN cohorts USING (user_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
