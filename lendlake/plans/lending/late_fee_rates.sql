WITH rated AS (
    SELECT loan_id,
           book_type_id IS NOT DISTINCT FROM 1 AS reading_material,
           month(loan_date) BETWEEN 6 AND 9 AS summer,
           CASE WHEN isodow(loan_date) >= 6 THEN 20 WHEN summer THEN 30 ELSE 40 END AS standard_fee
    FROM book_loans LEFT JOIN book_instances USING (instance_id) LEFT JOIN books USING (book_id)
)
SELECT loan_id,
       reading_material,
       CASE WHEN reading_material AND NOT summer THEN 50 ELSE standard_fee END AS fee_per_day,
       standard_fee AS report_fee_per_day
FROM rated
