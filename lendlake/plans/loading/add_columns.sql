SELECT user_id,
       user_name,
       regexp_extract(user_name, '[^ ]+') AS first_name,
       trim(regexp_replace(user_name, '[^ ]+', ''), ' ') AS surname
FROM users
