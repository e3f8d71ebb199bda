WITH {{all_messages}},
banded AS (
    SELECT
        *,
        len([bound FOR bound IN [0, 0.0001, 0.001, 0.01, 0.1, 1, 10, 100, 1000]::DOUBLE[] IF bound <= number]) AS band
    FROM counted
)
SELECT
    day, band::INTEGER AS band, count(*) AS transactions, sum(number) AS total_amount,
    count(*) / sum(count(*)) OVER (PARTITION BY day) AS count_share
FROM banded
GROUP BY day, band
