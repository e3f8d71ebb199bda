WITH {{all_messages}},
{{arrival_summaries}},
grid AS (
    SELECT unnest(range(day::TIMESTAMP, day + INTERVAL 1 DAY, INTERVAL 5 MINUTE)) AS window_start
    FROM (SELECT DISTINCT day FROM valid WHERE feed <> 'block')
),
known AS (
    SELECT window_start, coalesce(rate, 0) AS rate, coalesce(rate_time < window_start, false) AS carried
    FROM grid ASOF LEFT JOIN ticks ON window_start + INTERVAL 5 MINUTE > rate_time
)
SELECT
    window_start,
    coalesce(nb_transaction, 0) AS nb_transaction,
    coalesce(total, 0) AS total_amount,
    known.rate,
    carried,
    total_amount * known.rate AS total_amount_euro
FROM known LEFT JOIN summaries USING (window_start)
