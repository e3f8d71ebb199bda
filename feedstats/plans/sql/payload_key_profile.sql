WITH {{all_messages}}
SELECT
    feed,
    key AS json_key,
    kind AS json_type,
    count(*) AS messages,
    min(arrival_time) AS first_arrival,
    max(arrival_time) AS last_arrival,
    bool_or(role IS NOT NULL) AS expected
FROM members JOIN deliveries ON scope = feed AND id = seq LEFT JOIN feed_keys USING (feed, key)
GROUP BY ALL
