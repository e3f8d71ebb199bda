WITH {{all_messages}},
paused AS (
    SELECT
        feed,
        epoch(arrival_time - lag(arrival_time) OVER (PARTITION BY feed, hash_text ORDER BY arrival_time, seq)) AS pause
    FROM valid
    WHERE hash_text IS NOT NULL
)
SELECT
    feed,
    timeout_seconds,
    count(pause) AS repeats,
    count(*) FILTER (pause > timeout_seconds) AS missed,
    missed / nullif(repeats, 0) AS missed_share
FROM (SELECT *, unnest([60, 300, 900, 4000, 21600, 86400]) AS timeout_seconds FROM paused)
GROUP BY feed, timeout_seconds
