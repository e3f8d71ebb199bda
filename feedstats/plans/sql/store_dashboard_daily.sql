WITH {{checked_documents}}
SELECT
    indexed_at::DATE AS day,
    coalesce(sum(nb_transaction), 0)::BIGINT AS nb_transaction,
    coalesce(sum(amount) FILTER (doc_index = 'transactions'), 0) AS total_amount,
    coalesce(sum(euro) FILTER (doc_index = 'transactions'), 0) AS total_amount_euro,
    max(max_amount) AS max_amount,
    count(*) FILTER (doc_index = 'blocks') AS blocks,
    count(DISTINCT found_by) AS miners,
    coalesce(sum(euro) FILTER (doc_index = 'blocks'), 0) AS reward_euro,
    avg(amount) FILTER (doc_index = 'rates') AS mean_rate
FROM valid_documents
GROUP BY 1
