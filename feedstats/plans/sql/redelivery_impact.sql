WITH {{all_messages}},
delivered AS (
    WITH {{arrival_summaries}}
    SELECT * FROM summaries
),
once AS (
    WITH placed AS (
        SELECT *, arrival_window AS window_start FROM valid
        QUALIFY row_number() OVER (PARTITION BY feed, msg_partition, msg_offset ORDER BY arrival_time, seq) = 1
    ),
    {{summaries}}
    SELECT * FROM summaries
)
SELECT
    window_start,
    delivered.nb_transaction,
    delivered.nb_rate,
    delivered.total AS total_amount,
    delivered.total * delivered.rate AS total_amount_euro,
    coalesce(once.nb_transaction, 0) AS once_nb_transaction,
    coalesce(once.nb_rate, 0) AS once_nb_rate,
    coalesce(once.total, 0) AS once_total_amount,
    coalesce(once.total * once.rate, 0) AS once_total_amount_euro
FROM delivered LEFT JOIN once USING (window_start)
WHERE delivered.nb_transaction + delivered.nb_rate > coalesce(once.nb_transaction + once.nb_rate, 0)
