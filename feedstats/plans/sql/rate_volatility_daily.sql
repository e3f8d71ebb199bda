WITH {{all_messages}},
closes AS (
    SELECT day, arrival_window, last(number ORDER BY arrival_time, seq) AS close
    FROM positive_rates
    GROUP BY ALL
),
moves AS (
    SELECT day, ln(close / lag(close) OVER so_far) AS log_return, 1 - close / max(close) OVER so_far AS drawdown
    FROM closes
    WINDOW so_far AS (PARTITION BY day ORDER BY arrival_window)
)
SELECT
    day,
    count(log_return) AS nb_return,
    sqrt(coalesce(sum(log_return ^ 2), 0)) AS volatility,
    max(drawdown) AS max_drawdown
FROM moves
GROUP BY day
