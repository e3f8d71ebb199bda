-- For "texts" with columns scope, id and text: which are JSON objects, and the last member of each key.
shapes AS (
    SELECT *, CASE WHEN is_json THEN json_type(text) = 'OBJECT' ELSE false END AS is_object
    FROM (SELECT *, {{strict_json}} AS is_json FROM texts)
),
members AS (
    SELECT
        shapes.scope,
        shapes.id,
        entry.key,
        entry.value ->> '$' AS value,
        CASE entry.type
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'BIGINT' THEN 'number'
            WHEN 'UBIGINT' THEN 'number'
            WHEN 'DOUBLE' THEN 'number'
            ELSE lower(entry.type)
        END AS kind
    FROM shapes, json_each(CASE WHEN is_object THEN text ELSE '{}' END) AS entry
    QUALIFY row_number() OVER (PARTITION BY shapes.scope, shapes.id, entry.key ORDER BY entry.id DESC) = 1
)
