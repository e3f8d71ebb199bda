WITH {{all_messages}},
waits AS (
    SELECT arrival_time, (epoch_us(found) - epoch_us(arrival_time)) / 1e6 AS wait
    FROM transactions
    ASOF LEFT JOIN (SELECT DISTINCT arrival_time AS found FROM first_blocks) ON arrival_time <= found
)
SELECT
    date_trunc('hour', arrival_time) AS hour_start,
    count(*) AS nb_transaction,
    count(*) - count(wait) AS waiting,
    avg(wait) AS mean_wait_seconds,
    max(wait) AS longest_wait_seconds
FROM waits
GROUP BY hour_start
