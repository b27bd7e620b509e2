WITH overdue AS (
    SELECT user_id, due_date, book_type_id IS NOT DISTINCT FROM 1 AS reading_material
    FROM book_loans LEFT JOIN book_instances USING (instance_id) LEFT JOIN books USING (book_id)
    WHERE due_date < DATE '2023-12-15'
), late_days AS (
    SELECT *, due_date + 1 + unnest(range(DATE '2023-12-15' - due_date))::INTEGER AS late_day
    FROM (SELECT DISTINCT due_date, reading_material FROM overdue)
), charges AS (
    SELECT due_date, reading_material,
           sum(CASE WHEN reading_material AND month(late_day) NOT BETWEEN 6 AND 9 THEN 50
                    WHEN isodow(late_day) >= 6 THEN 20
                    WHEN month(late_day) BETWEEN 6 AND 9 THEN 30
                    ELSE 40 END) AS charge
    FROM late_days GROUP BY ALL
)
SELECT user_id, user_name, count(charge) AS overdue_loans, coalesce(sum(charge), 0)::BIGINT AS debt
FROM users
LEFT JOIN overdue USING (user_id)
LEFT JOIN charges USING (due_date, reading_material)
GROUP BY ALL
