SELECT author_name AS first_name,
       surname,
       CASE gender_id WHEN 1 THEN 'MUŠKI' WHEN 2 THEN 'ŽENSKI' WHEN 0 THEN 'NEPOZNATO'
            ELSE 'OSTALO' END AS gender,
       country_name,
       average_salary::DOUBLE AS average_salary
FROM authors JOIN countries USING (country_id)
WHERE gender_id IN (SELECT gender_id FROM genders)
