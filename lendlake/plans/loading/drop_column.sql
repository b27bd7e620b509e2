SELECT author_id, surname, date_of_birth, country_id, gender_id FROM authors
