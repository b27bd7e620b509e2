-- Each document's counts and the verdict of the default quality rules.
WITH parts AS (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS total
    FROM parts
), runs AS (
    SELECT doc, place, string_agg(word, ' ') OVER (
               PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM placed
    QUALIFY place + 7 <= total
), repeated AS (
    SELECT doc, place FROM runs QUALIFY count(*) OVER (PARTITION BY doc, run) > 1
), covered AS (
    SELECT doc, count(DISTINCT place + step) AS n FROM repeated, range(8) AS steps(step) GROUP BY doc
), stop_words AS (
    SELECT unnest(regexp_extract_all('
        the of and to a in is that it for was on are as with be at this have from
        or by not but an
        der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als
        auch es an
        le la les de des du un une et est en que qui dans pour pas sur au par avec
        ce il ne se à
        el la los las de del y en que un una es por con para no se su al lo
        como más', '\S+')) AS word
), stops AS (
    SELECT doc, count(*) AS n
    FROM placed
    WHERE word IN (SELECT unnest([word, upper(word[1]) || word[2:]]) FROM stop_words)
    GROUP BY doc
), counts AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered.n, 0) AS n_repeat_words, coalesce(stops.n, 0) AS n_stop_words,
           len(list_filter(lines, lambda line:
               regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦▪]'))) AS n_bullet_lines,
           len(list_filter(lines, lambda line:
               regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$'))) AS n_ellipsis_lines
    FROM parts LEFT JOIN covered USING (doc) LEFT JOIN stops USING (doc)
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 20 THEN 'length' END,
        CASE WHEN word_chars / nullif(n_words, 0) NOT BETWEEN 2.5 AND 12 THEN 'word_length' END,
        CASE WHEN n_symbols / nullif(n_words, 0) > 0.1 THEN 'symbols' END,
        CASE WHEN n_stop_words / nullif(n_words, 0) < 0.05 THEN 'stop_words' END,
        CASE WHEN n_repeat_words / nullif(n_words, 0) > 0.3 THEN 'repeated_words' END,
        CASE WHEN n_dup_lines / nullif(n_lines, 0) > 0.3 THEN 'repeated_lines' END,
        CASE WHEN n_bullet_lines / nullif(n_lines, 0) > 0.9 THEN 'bullet_lines' END,
        CASE WHEN n_ellipsis_lines / nullif(n_lines, 0) > 0.3 THEN 'ellipsis_lines' END
    ) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       failed_rules = '' AS kept, failed_rules
FROM judged
