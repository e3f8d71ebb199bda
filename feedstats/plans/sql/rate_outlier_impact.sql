WITH {{all_messages}},
judged AS (
    SELECT
        *,
        median(number) OVER (PARTITION BY date_trunc('hour', arrival_time)) AS hour_median,
        row_number() OVER (PARTITION BY arrival_window ORDER BY arrival_time DESC, seq DESC) = 1 AS prices_window
    FROM rates
),
uses AS (SELECT rate_seq AS seq, count(*) AS blocks FROM priced WHERE feed = 'block' GROUP BY ALL)
SELECT seq, arrival_time, number AS rate, hour_median, coalesce(blocks, 0) AS blocks_priced, prices_window
FROM judged LEFT JOIN uses USING (seq)
WHERE number <= 0 OR abs(number - hour_median) > abs(hour_median) / 10
