WITH {{checked_documents}}
SELECT
    doc_index,
    doc_type,
    doc_id,
    stored_documents.indexed_at,
    CASE WHEN doc_index NOT IN ('transactions', 'blocks', 'rates') THEN 'unknown_index'
         WHEN is_valid THEN 'migrated' ELSE 'invalid' END AS outcome,
    amount,
    euro AS amount_euro,
    max_amount,
    max_euro AS max_amount_euro,
    nb_transaction::BIGINT AS nb_transaction,
    found_by,
    time_text,
    CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ') AND time_text NOT LIKE '0000%'
         THEN try_strptime(time_text, '%Y-%m-%dT%H:%M:%SZ') END AS event_time,
    coalesce(event_time, valid_documents.indexed_at)::DATE AS day
FROM stored_documents LEFT JOIN valid_documents USING (doc_index, doc_type, doc_id)
