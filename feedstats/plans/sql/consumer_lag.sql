WITH {{deliveries}},
{{positions}},
reads AS (
    SELECT *, unnest((SELECT list(DISTINCT consumer_group) FROM offset_commits)) AS consumer_group
    FROM deliveries
)
SELECT
    consumer_group,
    feed,
    msg_partition,
    next_offset,
    count(DISTINCT msg_offset) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS pending,
    min(arrival_time) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS oldest_pending
FROM reads LEFT JOIN positions USING (consumer_group, feed, msg_partition)
GROUP BY ALL
