WITH prolific AS (
    SELECT author_id FROM authorship JOIN books USING (book_id)
    GROUP BY author_id HAVING count(DISTINCT book_id) > 5
)
SELECT (year(date_of_birth) // 10 * 10)::INTEGER AS birth_decade,
       CASE coalesce(genders.gender_id, 0)
            WHEN 1 THEN 'MUŠKI' WHEN 2 THEN 'ŽENSKI' WHEN 0 THEN 'NEPOZNATO'
            ELSE 'OSTALO' END AS gender,
       count(*) AS author_count
FROM authors
JOIN prolific USING (author_id)
LEFT JOIN genders ON genders.gender_id = authors.gender_id
GROUP BY birth_decade, gender
HAVING author_count >= 10
ORDER BY birth_decade, gender
