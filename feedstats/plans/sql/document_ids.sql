WITH {{all_messages}},
identified AS (
    SELECT DISTINCT
        'transactions' AS doc_index, epoch(arrival_window)::BIGINT AS source_id,
        'transaction-' || source_id AS doc_id, arrival_window AS arrival_time
    FROM valid WHERE feed <> 'block'
    UNION ALL SELECT 'rates', seq, 'rate-' || seq, arrival_time FROM rates
    UNION ALL
    SELECT 'blocks', seq, coalesce('block-hash-' || sha256(hash_text), 'block-' || seq), arrival_time FROM blocks
)
SELECT
    doc_index,
    source_id,
    doc_id,
    count(*) OVER (PARTITION BY doc_id) AS writes,
    row_number() OVER (PARTITION BY doc_id ORDER BY arrival_time DESC, source_id DESC) = 1 AS survives
FROM identified
