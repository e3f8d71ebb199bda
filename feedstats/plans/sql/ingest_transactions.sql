WITH {{all_messages}}
SELECT
    seq, arrival_time, number AS transaction_total_amount, hash_text AS transaction_hash,
    time_text AS transaction_timestamp, event_time
FROM transactions
