-- The documents that the indexing job makes from "valid", as one wide table.
{{arrival_summaries}},
document_fields AS (
    SELECT
        'transactions' AS doc_index, 'transaction' AS doc_type, epoch(window_start)::BIGINT AS source_id,
        transaction_total_amount AS amount, transaction_total_amount_euro AS amount_euro, max_amount, max_amount_euro,
        nb_transaction, transaction_timestamp AS time_text
    FROM summary_report
    UNION ALL BY NAME
    SELECT
        'blocks' AS doc_index,
        'block' AS doc_type,
        seq AS source_id,
        number AS amount,
        euro AS amount_euro,
        found_by,
        time_text
    FROM priced WHERE feed = 'block'
    UNION ALL BY NAME
    SELECT 'rates' AS doc_index, 'rate' AS doc_type, seq AS source_id, number AS amount, time_text FROM rates
),
document_report AS (
    SELECT
        doc_index, source_id, doc_type, doc_type || '-' || source_id AS doc_id, amount, amount_euro, max_amount,
        max_amount_euro, nb_transaction, found_by, time_text
    FROM document_fields
)
