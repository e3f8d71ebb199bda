WITH {{all_messages}},
miners AS (
    SELECT day, lower(trim(found_by, ' ')) AS miner, count(*) AS found
    FROM first_blocks
    WHERE miner <> ''
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        sum(found) OVER (PARTITION BY day) AS total,
        sum(found) OVER (PARTITION BY day ORDER BY found DESC, miner) - found AS ahead
    FROM miners
)
SELECT
    day,
    sum(found)::BIGINT AS blocks,
    count(*) AS miners,
    max(found / total) AS top_share,
    sum((found / total) ^ 2) AS concentration,
    count(*) FILTER (ahead * 2 <= total)::INTEGER AS majority_miners
FROM ranked
GROUP BY day
