WITH {{all_messages}}
SELECT
    feed, seq, arrival_time, number AS transaction_total_amount, hash_text AS transaction_hash,
    time_text AS transaction_timestamp, event_time
FROM transactions
UNION ALL BY NAME
SELECT feed, seq, arrival_time, number AS rate, time_text AS rate_timestamp, event_time FROM rates
