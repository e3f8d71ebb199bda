WITH {{all_messages}}
SELECT
    seq, hash_text AS transaction_hash, number AS amount, rate,
    (epoch_us(arrival_time) - epoch_us(rate_time)) / 1e6 AS rate_age_seconds, euro AS amount_euro
FROM priced
WHERE feed = 'transaction'
