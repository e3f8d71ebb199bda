WITH {{all_messages}},
kept AS (
    SELECT * FROM priced WHERE feed = 'transaction'
    QUALIFY row_number() OVER (PARTITION BY day, hash_text ORDER BY arrival_time DESC, seq DESC) = 1
)
SELECT
    day, row_number() OVER (PARTITION BY day ORDER BY number DESC, seq)::INTEGER AS place, seq,
    hash_text AS transaction_hash, number AS amount, euro AS amount_euro
FROM kept
QUALIFY place <= 10
