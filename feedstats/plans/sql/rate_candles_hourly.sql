WITH {{all_messages}},
volumes AS (SELECT date_trunc('hour', arrival_time) AS hour_start, sum(number) AS volume FROM counted GROUP BY ALL),
candles AS (
    SELECT
        date_trunc('hour', arrival_time) AS hour_start,
        first(number ORDER BY arrival_time, seq) AS open_rate,
        max(number) AS high_rate,
        min(number) AS low_rate,
        last(number ORDER BY arrival_time, seq) AS close_rate,
        count(*) AS ticks
    FROM positive_rates
    GROUP BY ALL
)
SELECT candles.*, coalesce(volume, 0) AS volume FROM candles LEFT JOIN volumes USING (hour_start)
