-- Every delivery of the three feeds.
deliveries AS (
    SELECT 'transaction' AS feed, * FROM transaction_feed
    UNION ALL BY NAME SELECT 'rate' AS feed, * FROM rate_feed
    UNION ALL BY NAME SELECT 'block' AS feed, * FROM block_feed
)
