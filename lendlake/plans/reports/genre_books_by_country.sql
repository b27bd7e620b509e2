SELECT country_name, count(DISTINCT book_id) AS book_count
FROM book_types
JOIN books USING (book_type_id)
JOIN authorship USING (book_id)
JOIN authors USING (author_id)
JOIN countries USING (country_id)
WHERE type_name = 'Art Book'
GROUP BY country_name
ORDER BY count(DISTINCT author_id) DESC, country_name
