WITH {{all_messages}}
SELECT seq, arrival_time, hash_text AS transaction_hash, number AS amount
FROM transactions
QUALIFY hash_text IS NULL
     OR (lag(arrival_time) OVER (PARTITION BY hash_text ORDER BY arrival_time, seq)
         >= arrival_time - INTERVAL 4000 SECOND) IS NOT TRUE
