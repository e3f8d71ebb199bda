WITH {{all_messages}}
SELECT
    hash_text AS transaction_hash,
    count(*) AS messages,
    min(number) AS min_amount,
    max(number) AS max_amount,
    first(number ORDER BY arrival_time, seq) AS first_amount,
    last(number ORDER BY arrival_time, seq) AS last_amount,
    first(msg_key ORDER BY arrival_time, seq) AS first_sender,
    last(msg_key ORDER BY arrival_time, seq) AS last_sender
FROM transactions
WHERE hash_text IS NOT NULL
GROUP BY hash_text
HAVING count(DISTINCT number) > 1
