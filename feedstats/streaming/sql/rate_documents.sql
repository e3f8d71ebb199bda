WITH {{all_messages}}
SELECT
    seq,
    'rates' AS doc_index,
    'rate' AS doc_type,
    'rate-' || seq AS doc_id,
    number AS rate,
    time_text AS rate_timestamp
FROM rates
