WITH {{all_messages}}
SELECT
    hash_text AS transaction_hash,
    count(*) AS messages,
    min(arrival_time) AS first_arrival,
    max(arrival_time) AS last_arrival,
    last(number ORDER BY arrival_time, seq) AS amount,
    last(time_text ORDER BY arrival_time, seq) AS transaction_timestamp
FROM transactions
WHERE hash_text IS NOT NULL
GROUP BY hash_text
