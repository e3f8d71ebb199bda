WITH {{all_messages}}
SELECT
    feed,
    msg_key,
    count(*) AS received,
    count(reason) AS rejected,
    count(*) FILTER (reason IS NULL AND event_time IS NULL) AS undated,
    count(*) FILTER (delay > 300) AS delayed,
    median(delay) AS median_delay
FROM (
    SELECT *, CASE WHEN reason IS NULL THEN (epoch_us(arrival_time) - epoch_us(event_time)) / 1e6 END AS delay
    FROM messages
)
GROUP BY ALL
