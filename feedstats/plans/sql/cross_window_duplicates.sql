WITH {{all_messages}}
SELECT
    hash_text AS transaction_hash,
    sum(messages)::BIGINT AS messages,
    count(*) AS windows,
    min(arrival_window) AS first_window,
    max(arrival_window) AS last_window,
    last(number ORDER BY arrival_window) AS final_amount,
    list_sum(list(number ORDER BY arrival_window)[:-2]) AS overcounted_amount
FROM counted
WHERE hash_text IS NOT NULL
GROUP BY hash_text
HAVING count(*) > 1
