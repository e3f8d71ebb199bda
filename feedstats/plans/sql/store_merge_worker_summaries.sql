WITH {{checked_documents}},
slots AS (
    SELECT
        time_bucket(INTERVAL 5 MINUTE, indexed_at) AS slot_start,
        count(*) AS summaries,
        sum(nb_transaction)::BIGINT AS nb_transaction,
        sum(amount) AS total_amount,
        max(max_amount) AS max_amount,
        coalesce(last(euro / amount ORDER BY indexed_at, euro / amount) FILTER (amount <> 0 AND euro <> 0), 0) AS rate
    FROM valid_documents
    WHERE doc_index = 'transactions'
    GROUP BY 1
)
SELECT *, total_amount * rate AS total_amount_euro, max_amount * rate AS max_amount_euro FROM slots
