WITH {{checked_requests}},
applied AS (
    SELECT
        request_id,
        request.document,
        coalesce(lag(request.document) OVER address, stored.document) AS before,
        coalesce(doc_version, 0) + row_number() OVER address AS doc_version
    FROM checked_requests AS request LEFT JOIN stored_documents AS stored USING (doc_index, doc_type, doc_id)
    WHERE reason IS NULL
    WINDOW address AS (PARTITION BY doc_index, doc_type, doc_id ORDER BY requested_at, request_id)
)
SELECT
    request_id,
    CASE WHEN before IS NULL THEN 'created' WHEN before = document THEN 'unchanged' ELSE 'updated' END AS outcome,
    doc_version
FROM applied
UNION ALL
SELECT request_id, reason, NULL FROM checked_requests WHERE reason IS NOT NULL
