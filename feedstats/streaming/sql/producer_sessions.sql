WITH {{all_messages}},
marked AS (
    SELECT *, arrival_time - lag(arrival_time) OVER producer > INTERVAL 1 HOUR AS starts_anew
    FROM messages
    WINDOW producer AS (PARTITION BY feed, msg_key ORDER BY arrival_time, seq)
),
numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY feed, msg_key ORDER BY arrival_time, seq) AS spell
    FROM marked
)
SELECT
    feed,
    msg_key,
    min(arrival_time) AS first_arrival,
    max(arrival_time) AS last_arrival,
    count(*) AS received,
    count(reason) AS rejected
FROM numbered
GROUP BY feed, msg_key, spell
