SELECT country_id, country_name, population, average_salary::DOUBLE AS average_salary FROM countries
