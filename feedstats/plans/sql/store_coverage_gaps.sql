WITH {{checked_documents}},
spells AS (
    SELECT
        doc_index,
        lag(indexed_at) OVER (PARTITION BY doc_index ORDER BY indexed_at) AS silent_from,
        indexed_at AS silent_until
    FROM valid_documents
)
SELECT *, epoch(silent_until - silent_from) AS silent_seconds FROM spells WHERE silent_seconds > 3600
