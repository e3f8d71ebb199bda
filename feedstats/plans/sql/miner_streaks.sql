WITH {{all_messages}},
changes AS (
    SELECT seq, arrival_time, found_by, found_by IS DISTINCT FROM lag(found_by) OVER arrival AS is_change
    FROM first_blocks
    WINDOW arrival AS (ORDER BY arrival_time, seq)
),
runs AS (SELECT *, sum(is_change::INTEGER) OVER (ORDER BY arrival_time, seq) AS run FROM changes)
SELECT
    first(runs.seq ORDER BY arrival_time, runs.seq) AS seq,
    found_by,
    count(*) AS blocks,
    min(arrival_time) AS first_arrival,
    max(arrival_time) AS last_arrival
FROM runs
WHERE found_by <> ''
GROUP BY found_by, run
HAVING count(*) >= 2
