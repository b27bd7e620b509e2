-- DuckDB's levenshtein counts bytes, so one edit is spelled out: after the common start, the
-- surnames are equal once either or both skip a character.
WITH RECURSIVE folded AS (
    SELECT author_id, date_of_birth,
           replace(lower(nfc_normalize(author_name)), ' ', '') AS first_name,
           replace(lower(nfc_normalize(surname)), ' ', '') AS last_name
    FROM authors
    WHERE first_name <> '' AND last_name <> ''
), splits AS (
    SELECT one.author_id AS reached, other.author_id AS neighbour,
           one.last_name AS a, other.last_name AS b, unnest(range(length(a) + 1)) AS common
    FROM folded one JOIN folded other USING (date_of_birth, first_name)
), matches AS (
    SELECT DISTINCT reached, neighbour
    FROM splits
    WHERE left(a, common) = left(b, common)
      AND (substr(a, common + 2) IN (substr(b, common + 1), substr(b, common + 2))
           OR substr(a, common + 1) = substr(b, common + 2))
), reachable (author_id, reached) AS (
    SELECT author_id, author_id FROM folded
    UNION
    SELECT author_id, neighbour FROM reachable JOIN matches USING (reached)
)
SELECT author_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY author_id
HAVING cluster_size > 1
