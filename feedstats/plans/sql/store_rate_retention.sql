WITH {{checked_documents}}
SELECT
    date_trunc('hour', indexed_at) AS hour_start,
    count(*) AS documents,
    min(amount) AS min_rate,
    max(amount) AS max_rate,
    avg(amount) AS mean_rate,
    last(amount ORDER BY indexed_at, amount) AS last_rate
FROM valid_documents
WHERE doc_index = 'rates' AND indexed_at < (SELECT max(indexed_at)::DATE - 30 FROM stored_documents)
GROUP BY 1
