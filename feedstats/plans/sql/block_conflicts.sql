WITH {{all_messages}}
SELECT
    hash_text AS block_hash,
    count(*) AS messages,
    count(DISTINCT (found_by, number)) AS variants,
    min(number) AS min_reward,
    max(number) AS max_reward,
    first(found_by ORDER BY arrival_time, seq) AS first_found_by,
    last(found_by ORDER BY arrival_time, seq) AS last_found_by
FROM blocks
WHERE hash_text IS NOT NULL
GROUP BY hash_text
HAVING variants > 1
