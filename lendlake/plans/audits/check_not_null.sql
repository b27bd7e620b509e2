WITH required (table_name, column_name) AS (
    VALUES ('genders', 'gender_name'), ('book_types', 'type_name'),
           ('countries', 'country_name'), ('countries', 'population'),
           ('countries', 'average_salary'),
           ('libraries', 'library_name'), ('libraries', 'start_time'), ('libraries', 'end_time'),
           ('authors', 'author_name'), ('authors', 'surname'), ('authors', 'date_of_birth'),
           ('books', 'title'), ('books', 'publication_date'),
           ('book_instances', 'instance_code'), ('users', 'user_name')
), filled AS (
    UNPIVOT (SELECT row_id, COLUMNS(* EXCLUDE row_id)::VARCHAR FROM staged_rows)
    ON COLUMNS(* EXCLUDE row_id) INTO NAME column_name VALUE content
)
SELECT DISTINCT table_name, row_id, column_name
FROM staged_rows JOIN required USING (table_name) ANTI JOIN filled USING (row_id, column_name)
