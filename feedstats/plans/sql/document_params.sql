-- DuckDB respells very small and very large numbers, which the job keeps as they were written.
WITH texts AS (SELECT DISTINCT '' AS scope, request_id AS id, params AS text FROM index_requests),
{{members}}
SELECT id AS request_id, key AS param_key, value AS param_value, NOT is_object AS defaulted
FROM shapes LEFT JOIN members USING (scope, id)
