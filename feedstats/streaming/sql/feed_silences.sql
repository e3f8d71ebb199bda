WITH {{all_messages}},
steps AS (
    SELECT
        feed,
        lag(arrival_time) OVER (PARTITION BY feed ORDER BY arrival_time) AS silent_from,
        arrival_time AS silent_until
    FROM valid
)
SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds FROM steps WHERE silent_seconds > 900
