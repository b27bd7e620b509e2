SELECT 'lent_before_publication' AS rule, loan_id AS row_key, book_id,
       (publication_date - loan_date)::INTEGER AS days_early
FROM book_loans JOIN book_instances USING (instance_id) JOIN books USING (book_id)
WHERE loan_date < publication_date
UNION ALL
SELECT 'published_before_birth', authorship_id, book_id, (date_of_birth - publication_date)::INTEGER
FROM authorship JOIN authors USING (author_id) JOIN books USING (book_id)
WHERE publication_date < date_of_birth
