WITH {{checked_requests}},
written AS (
    SELECT
        doc_index, doc_type, doc_id, count(*) AS writes, max(requested_at) AS requested_at,
        last(document ORDER BY requested_at, request_id) AS requested
    FROM checked_requests
    WHERE reason IS NULL
    GROUP BY ALL
)
SELECT
    doc_index,
    doc_type,
    doc_id,
    coalesce(doc_version, 0) + coalesce(writes, 0) AS doc_version,
    coalesce(requested_at, indexed_at) AS indexed_at,
    coalesce(requested, document) AS document
FROM stored_documents FULL JOIN written USING (doc_index, doc_type, doc_id)
