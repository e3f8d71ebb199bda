WITH {{all_messages}}
SELECT seq, arrival_time, hash_text AS transaction_hash, number AS amount, rate, euro AS amount_euro
FROM priced
WHERE feed = 'transaction' AND euro >= 1e6
