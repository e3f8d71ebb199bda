WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered_lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(body, chr(10)) AS parts FROM texts)
), lines AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(line), '[0-9]', '0', 'g'), '[^\x20\x09-\x0D]+') AS normal
    FROM numbered_lines
    WHERE len(normal) > 0
), versions AS (
    SELECT DISTINCT source, list(normal ORDER BY place) AS normals FROM lines GROUP BY doc_id, source
), boilerplate AS (
    SELECT source, normal
    FROM (SELECT source, unnest(list_distinct(normals)) AS normal, count(*) OVER (PARTITION BY source) AS size FROM versions)
    GROUP BY source, normal
    HAVING count(*) > 5 AND 100 * count(*) > min(size)
), line_totals AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates, count(b.normal) AS removed, sum(len(b.normal)) AS removed_words
    FROM lines l LEFT JOIN boilerplate b ON l.source IS NOT DISTINCT FROM b.source AND l.normal = b.normal
    GROUP BY doc_id
), words AS (
    SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM words
    QUALIFY place + 7 <= size
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(8) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       coalesce(duplicates, 0) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND 2 * coalesce(removed_words, 0) <= n_words AS kept,
       coalesce(removed, 0) AS n_removed_lines, coalesce(removed_words, 0)::BIGINT AS n_removed_words
FROM texts LEFT JOIN line_totals USING (doc_id) LEFT JOIN repeats USING (doc_id)
