WITH {{all_messages}},
miners AS (
    SELECT
        grain, date_trunc(grain, arrival_time)::DATE AS period_start, found_by,
        count(*) AS blocks, sum(number) AS reward, sum(euro) AS reward_euro
    FROM (SELECT *, unnest(['day', 'month']) AS grain FROM first_blocks)
    GROUP BY ALL
)
SELECT
    *,
    blocks / sum(blocks) OVER (PARTITION BY grain, period_start) AS block_share,
    rank() OVER (PARTITION BY grain, period_start ORDER BY blocks DESC)::INTEGER AS place
FROM miners
