-- The distinct index requests, with the reason if one is incomplete.
requests AS (SELECT DISTINCT * FROM index_requests),
texts AS (SELECT '' AS scope, request_id AS id, document AS text FROM requests),
{{members}},
checked_requests AS (
    SELECT
        requests.*,
        CASE WHEN (doc_index <> '' AND doc_type <> '' AND doc_id <> '') IS NOT TRUE THEN 'bad_address'
             WHEN NOT is_object THEN 'bad_document' END AS reason
    FROM requests JOIN shapes ON shapes.id = request_id
)
