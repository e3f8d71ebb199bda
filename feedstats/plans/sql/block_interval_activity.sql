WITH {{all_messages}},
closers AS (SELECT arrival_time AS closed, min(seq) AS block_seq FROM first_blocks GROUP BY ALL),
activity AS (
    SELECT block_seq AS seq, count(*) AS nb_transaction, sum(number) AS total_amount
    FROM transactions ASOF JOIN closers ON arrival_time <= closed
    GROUP BY block_seq
)
SELECT
    seq,
    arrival_time,
    (epoch_us(arrival_time) - epoch_us(lag(arrival_time) OVER (ORDER BY arrival_time, seq))) / 1e6 AS interval_seconds,
    coalesce(nb_transaction, 0) AS nb_transaction,
    coalesce(total_amount, 0) AS total_amount
FROM first_blocks LEFT JOIN activity USING (seq)
