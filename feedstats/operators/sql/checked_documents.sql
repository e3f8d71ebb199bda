-- The stored documents with their parsed fields, and whether each is valid for its index.
texts AS (SELECT doc_index AS scope, [doc_type, doc_id] AS id, document AS text FROM stored_documents),
{{members}},
index_keys(doc_index, key, role) AS (
    VALUES
        ('transactions', 'transaction_total_amount', 'amount'),
        ('transactions', 'transaction_total_amount_euro', 'euro'),
        ('transactions', 'max_amount', 'max'),
        ('transactions', 'max_amount_euro', 'max_euro'),
        ('transactions', 'nb_transaction', 'count'),
        ('transactions', 'transaction_timestamp', 'time'),
        ('blocks', 'block_reward', 'amount'),
        ('blocks', 'block_reward_euro', 'euro'),
        ('blocks', 'foundBy', 'miner'),
        ('blocks', 'block_timestamp', 'time'),
        ('rates', 'rate', 'amount'),
        ('rates', 'timestamp', 'time')
),
document_values AS (
    SELECT
        doc_index,
        id[1] AS doc_type,
        id[2] AS doc_id,
        count(*) FILTER (
            CASE WHEN role IN ('time', 'miner') THEN kind IN ('string', 'null')
                 ELSE kind = 'number' AND isfinite(number) AND (role <> 'count' OR number = floor(number)) END
        ) = CASE doc_index WHEN 'transactions' THEN 6 WHEN 'blocks' THEN 4 ELSE 2 END AS is_valid,
        max(number) FILTER (role = 'amount') AS amount,
        max(number) FILTER (role = 'euro') AS euro,
        max(number) FILTER (role = 'max') AS max_amount,
        max(number) FILTER (role = 'max_euro') AS max_euro,
        max(number) FILTER (role = 'count') AS nb_transaction,
        max(value) FILTER (role = 'miner') AS found_by,
        max(value) FILTER (role = 'time') AS time_text
    FROM (SELECT *, try_cast(value AS DOUBLE) AS number FROM members) JOIN index_keys USING (key)
    WHERE scope = doc_index
    GROUP BY doc_index, id
),
checked_documents AS (SELECT * FROM stored_documents LEFT JOIN document_values USING (doc_index, doc_type, doc_id)),
valid_documents AS (SELECT * FROM checked_documents WHERE is_valid)
