WITH {{checked_documents}},
ticks AS (
    SELECT indexed_at AS rate_time, max(amount) AS rate
    FROM valid_documents
    WHERE doc_index = 'rates' AND amount > 0
    GROUP BY ALL
),
unpriced AS (SELECT * FROM valid_documents WHERE doc_index = 'blocks' AND euro = 0 AND amount <> 0)
SELECT
    doc_type,
    doc_id,
    amount AS block_reward,
    rate,
    amount * rate AS block_reward_euro,
    doc_version + 1 AS doc_version
FROM unpriced ASOF JOIN ticks ON indexed_at >= rate_time
