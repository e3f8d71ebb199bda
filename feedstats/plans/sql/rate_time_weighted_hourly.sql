WITH {{all_messages}},
spans AS (
    SELECT
        number,
        arrival_time AS since,
        lead(arrival_time, 1, TIMESTAMP '9999-12-31') OVER (ORDER BY arrival_time, seq) AS until
    FROM positive_rates
),
hours AS (SELECT DISTINCT date_trunc('hour', arrival_time) AS hour_start FROM positive_rates),
shares AS (
    SELECT
        hour_start,
        number,
        epoch_us(least(until, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(since, hour_start)) AS micros
    FROM hours JOIN spans ON since < hour_start + INTERVAL 1 HOUR AND until > hour_start
)
SELECT hour_start, sum(number * micros) / sum(micros) AS weighted_rate, sum(micros) / 1e6 AS covered_seconds
FROM shares
GROUP BY hour_start
