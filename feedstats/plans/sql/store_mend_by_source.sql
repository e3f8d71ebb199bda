WITH wanted AS ({{indexed_documents}}),
held AS (
    WITH stored_documents AS (SELECT * FROM feed_documents),
    {{checked_documents}}
    SELECT *, CASE doc_index WHEN 'rates' THEN rate_seq WHEN 'blocks' THEN block_seq WHEN 'transactions' THEN window_epoch END AS source_id
    FROM checked_documents
),
compared AS (
    SELECT
        h.doc_index, h.doc_type, h.doc_id, h.source_id, h.indexed_at,
        CASE
            WHEN w.doc_id IS NULL THEN 'stray'
            WHEN h.is_valid IS NOT TRUE OR h.doc_type <> w.doc_type THEN 'damaged'
            WHEN h.nb_transaction IS DISTINCT FROM w.nb_transaction
                OR h.found_by IS DISTINCT FROM w.found_by
                OR h.time_text IS DISTINCT FROM w.time_text
                OR abs(h.amount - w.amount) > 1e-9 * greatest(abs(h.amount), abs(w.amount))
                OR abs(h.euro - w.amount_euro) > 1e-9 * greatest(abs(h.euro), abs(w.amount_euro))
                OR abs(h.max_amount - w.max_amount) > 1e-9 * greatest(abs(h.max_amount), abs(w.max_amount))
                OR abs(h.max_euro - w.max_amount_euro) > 1e-9 * greatest(abs(h.max_euro), abs(w.max_amount_euro))
                THEN 'stale'
        END AS fault
    FROM held h LEFT JOIN wanted w ON h.doc_index = w.doc_index AND h.source_id = w.source_id
),
judged AS (
    SELECT
        doc_index, doc_type, doc_id, source_id,
        coalesce(fault, if(row_number() OVER same_source = 1, 'kept', 'duplicate')) AS outcome
    FROM compared
    WINDOW same_source AS (PARTITION BY doc_index, source_id, fault ORDER BY indexed_at, doc_id)
)
SELECT * FROM judged
UNION ALL
SELECT doc_index, doc_type, doc_id, source_id, 'written'
FROM wanted ANTI JOIN (SELECT * FROM judged WHERE outcome = 'kept') USING (doc_index, source_id)
