SELECT library_name, count(instance_id) AS copy_count
FROM libraries LEFT JOIN book_instances USING (library_id)
GROUP BY ALL
ORDER BY copy_count DESC, library_name
LIMIT 3
