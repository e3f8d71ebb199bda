WITH complete_requests AS (WITH {{checked_requests}} SELECT * FROM checked_requests WHERE reason IS NULL),
complete_documents AS (
    WITH texts AS (SELECT doc_index AS scope, [doc_type, doc_id] AS id, document AS text FROM stored_documents),
    {{members}}
    SELECT scope AS doc_index, id[1] AS doc_type, id[2] AS doc_id, text AS document
    FROM shapes
    WHERE is_object AND scope <> '' AND id[1] <> '' AND id[2] <> ''
),
request_options AS (
    SELECT request_id, count(*) AS size, string_agg(concat_ws('=', param_key, param_value), '&' ORDER BY param_key) AS text
    FROM ({{document_params}})
    WHERE param_key NOT IN ('_index', '_type', '_id')
    GROUP BY request_id
)
SELECT
    doc_index,
    doc_type,
    doc_id,
    row_number() OVER (PARTITION BY doc_index, doc_type, doc_id ORDER BY requested_at NULLS FIRST, request_id) AS write_order,
    request_id,
    translate(document, chr(13) || chr(10), '  ') AS document,
    coalesce(size, 0) AS option_count,
    coalesce(text, '') AS options
FROM (SELECT * FROM complete_requests UNION ALL BY NAME SELECT * FROM complete_documents)
LEFT JOIN request_options USING (request_id)
