WITH {{deliveries}},
windows AS (
    SELECT
        feed, msg_partition, time_bucket(INTERVAL 5 MINUTE, arrival_time) AS window_start,
        count(*) AS size, sum(strlen(msg_value)) AS bytes
    FROM deliveries
    GROUP BY ALL
)
SELECT
    feed,
    msg_partition,
    sum(size)::BIGINT AS messages,
    coalesce(sum(bytes), 0)::BIGINT AS value_bytes,
    sum(size) / avg(sum(size)) OVER (PARTITION BY feed) AS "load",
    max(size) AS peak_messages,
    last(window_start ORDER BY size, window_start) AS peak_window
FROM windows
GROUP BY feed, msg_partition
