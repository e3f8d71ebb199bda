WITH {{deliveries}},
{{positions}},
starts AS (SELECT * FROM positions WHERE consumer_group = 'stats' AND feed IN ('transaction', 'rate', 'block'))
SELECT
    feed,
    msg_partition,
    next_offset AS start_offset,
    count(msg_offset) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS deliveries,
    greatest(max(msg_offset) + 1, next_offset) AS saved_offset
FROM deliveries FULL JOIN starts USING (feed, msg_partition)
GROUP BY feed, msg_partition, next_offset
