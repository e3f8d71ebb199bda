WITH {{deliveries}},
steps AS (
    SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY feed, msg_partition ORDER BY msg_offset) - 1 AS gap
    FROM deliveries
)
SELECT
    feed,
    msg_partition,
    count(*) AS deliveries,
    count(DISTINCT msg_offset) AS offsets,
    count(*) - count(DISTINCT msg_offset) AS redelivered,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    count(*) FILTER (gap > 0) AS gaps,
    coalesce(sum(gap) FILTER (gap > 0), 0)::BIGINT AS missing,
    coalesce(max(gap) FILTER (gap > 0), 0) AS longest_gap
FROM steps
GROUP BY feed, msg_partition
