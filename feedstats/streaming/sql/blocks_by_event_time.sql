WITH {{all_messages}},
{{on_time}},
held AS (
    SELECT
        event_time AS since,
        last(number ORDER BY arrival_time, seq) AS rate FROM on_time WHERE feed = 'rate' GROUP BY ALL
)
SELECT
    seq,
    event_time,
    found_by,
    number AS block_reward,
    coalesce(rate, 0) AS rate,
    number * coalesce(rate, 0) AS block_reward_euro
FROM (SELECT * FROM on_time WHERE feed = 'block') ASOF LEFT JOIN held ON event_time >= since
