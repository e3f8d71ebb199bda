WITH {{checked_documents}},
grouped AS (
    SELECT *, CASE WHEN is_valid AND doc_index <> 'transactions' THEN NULL ELSE doc_id END AS own_id
    FROM checked_documents
)
SELECT doc_index, doc_type, doc_id, indexed_at, count(*) OVER replays - 1 AS removed
FROM grouped
WINDOW replays AS (PARTITION BY doc_index, doc_type, own_id, amount, found_by, time_text)
QUALIFY row_number() OVER (replays ORDER BY indexed_at, doc_id) = 1
