-- One summary per window_start of "placed", which holds the transactions and rates of each window.
summaries AS (
    SELECT
        window_start,
        greatest(coalesce(max(number) FILTER (feed = 'transaction' AND is_last), 0), 0) AS max_amount,
        coalesce(sum(number) FILTER (feed = 'transaction' AND is_last), 0) AS total,
        count(*) FILTER (feed = 'transaction') AS nb_transaction,
        count(*) FILTER (feed = 'rate') AS nb_rate,
        coalesce(last(number ORDER BY arrival_time, seq) FILTER (feed = 'rate'), 0) AS rate,
        last(seq ORDER BY arrival_time, seq) FILTER (feed = 'rate') AS rate_seq,
        CASE WHEN nb_transaction = 0 THEN ''
             ELSE last(time_text ORDER BY arrival_time, seq) FILTER (feed = 'transaction') END AS last_timestamp
    FROM (
        SELECT
            *,
            row_number() OVER (PARTITION BY window_start, feed, hash_text ORDER BY arrival_time DESC, seq DESC) = 1
                AS is_last
        FROM placed
        WHERE feed <> 'block' AND window_start IS NOT NULL
    )
    GROUP BY window_start
),
summary_report AS (
    SELECT
        window_start,
        max_amount,
        max_amount * rate AS max_amount_euro,
        total AS transaction_total_amount,
        total * rate AS transaction_total_amount_euro,
        nb_transaction::INTEGER AS nb_transaction,
        last_timestamp AS transaction_timestamp
    FROM summaries
)
