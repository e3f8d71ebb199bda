WITH {{all_messages}},
lags AS (
    SELECT feed, epoch(max(event_time) OVER earlier) - epoch(event_time) AS lag
    FROM valid
    WHERE event_time <= arrival_time
    WINDOW earlier AS (PARTITION BY feed ORDER BY arrival_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT
    feed,
    delay_seconds,
    count(*) AS messages,
    count(*) FILTER (lag > delay_seconds) AS late,
    late / messages AS late_share
FROM (SELECT *, unnest([0, 60, 300, 600, 4000, 86400]) AS delay_seconds FROM lags)
GROUP BY feed, delay_seconds
