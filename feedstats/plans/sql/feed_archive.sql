WITH {{deliveries}}
SELECT
    feed,
    arrival_time::DATE AS day,
    count(*) AS messages,
    count(*) FILTER (msg_value IS NULL) AS null_values,
    count(*) FILTER (msg_value = '') AS empty_values,
    coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes,
    min(arrival_time) AS first_arrival,
    max(arrival_time) AS last_arrival
FROM deliveries
GROUP BY ALL
