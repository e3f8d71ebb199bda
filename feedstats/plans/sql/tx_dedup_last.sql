WITH {{all_messages}}
SELECT
    seq, arrival_window AS window_start, hash_text AS transaction_hash, number AS amount,
    time_text AS transaction_timestamp, messages
FROM counted
