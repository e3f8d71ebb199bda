WITH {{all_messages}},
moves AS (
    SELECT seq, arrival_time, number AS rate, lag(number) OVER (ORDER BY arrival_time, seq) AS previous_rate
    FROM positive_rates
)
SELECT *, rate / previous_rate AS ratio FROM moves WHERE ratio > 1.01 OR ratio < 0.99
